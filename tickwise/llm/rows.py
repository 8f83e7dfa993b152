"""Keeping or dropping whole rows by what their text says."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_rows(docs: DataFrame, text_column: str, make_judge: Callable[[], Callable[[pa.Array], list[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose texts the judge accepts, in place and with all their columns.

    Every task makes a judge of its own, which may remember what it has seen.
    """
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = make_judge()
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
