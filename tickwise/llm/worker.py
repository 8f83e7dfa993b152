"""State that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any


def kept_in_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """``make()`` on first use of ``key`` in this Python process, the same object afterwards.

    Task code travels by value, so its module globals are new in every task; Spark reuses the worker
    process, and a module of its own registered there outlives the task.
    """
    store = sys.modules.setdefault("_tickwise_worker_state", types.ModuleType("_tickwise_worker_state"))
    if key not in store.__dict__:
        store.__dict__[key] = make()
    return store.__dict__[key]
