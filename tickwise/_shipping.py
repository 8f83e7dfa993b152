"""Make the package's Python task code travel with the task.

Functions that run inside Python workers (``mapInPandas`` and pandas UDF
bodies) are pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_registered = False


def ship_package_by_value() -> None:
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["tickwise"])
        _registered = True
