"""Finding benchmark items inside documents, by MinHash containment over size-partitioned windows.

A MinHash of a long document says nothing about a short item in it. So items are partitioned by their
number of shingles, in powers of two, and for each partition a document is seen as windows of two blocks
of that size: an item that occurs in it lies wholly inside one window, of which it is a quarter or more.
Any minimum that window and item share makes a candidate, which is verified on the exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.rows import keep_rows
from tickwise.llm.shingles import mix, row_hashes, shingle_hashes
from tickwise.llm.storage import written

SHINGLE_WORDS = 5
PERCENT = 80
HASHES = 64  # misses an item that is a fifth of its window about once in a million times
ITEM_SHINGLES = 2_000_000  # shingles of the items that are searched for at once

Items = list[tuple[int, np.ndarray]]  # item id, its distinct shingles


def _signatures(items: Items) -> tuple[np.ndarray, dict[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Hash multipliers, and for each window size and hash the items' sorted minima with their places."""
    factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    sizes = np.array([1 << (len(s) - 1).bit_length() for _, s in items])
    found = {}
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        least = np.array([[(items[i][1] * f).min() for f in factors] for i in own], np.uint64)
        order = np.argsort(least, axis=0)
        found[size] = [(least[order[:, k], k], own[order[:, k]]) for k in range(HASHES)]
    return factors, found


def item_search(items: Items, percent: int = PERCENT) -> Callable[[pa.Array], Iterator[tuple[int, int, int]]]:
    """A function from texts to ``(row, place in items, shared shingles)`` of every item contained."""
    factors, signatures = _signatures(items)

    def blocks(bounds: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per window size: its blocks' starts among those of the size before, their rows, and which are followed by one of the same row."""
        rows = np.flatnonzero(np.diff(bounds))
        count, size, out = np.diff(bounds)[rows], 1, []
        for wanted in signatures:  # ascending powers of two
            ahead, step = np.cumsum(count) - count, wanted // size
            count, size = -(-count // step), wanted
            place = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            owner = np.repeat(rows, count)
            out.append((wanted, np.repeat(ahead, count) + place * step, owner, np.flatnonzero(owner[1:] == owner[:-1])))
        return out

    def candidates(hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        pairs: set[tuple[int, int]] = set()
        levels = blocks(bounds)
        for k, factor in enumerate(factors):
            least = hashes * factor
            for wanted, starts, owner, followed in levels:
                least = np.minimum.reduceat(least, starts)
                window = least.copy()
                window[followed] = np.minimum(least[followed], least[followed + 1])
                minima, places = signatures[wanted][k]
                low = np.searchsorted(minima, window)
                for at in np.flatnonzero(minima[np.minimum(low, len(minima) - 1)] == window).tolist():
                    i = int(low[at])
                    while i < len(minima) and minima[i] == window[at]:
                        pairs.add((int(owner[at]), int(places[i])))
                        i += 1
        return pairs

    def run(texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        for first, hashes, bounds in shingle_hashes(texts, SHINGLE_WORDS):
            if not len(hashes):
                continue
            last, own = -1, hashes
            for row, item in sorted(candidates(hashes, bounds)):
                if row != last:
                    last, own = row, np.unique(hashes[bounds[row] : bounds[row + 1]])
                wanted = items[item][1]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if 100 * shared >= percent * len(wanted):
                    yield first + row, item, shared

    return run


def item_blocks(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[Items]:
    """The benchmark's items with their shingles, in blocks small enough to send to every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(x) for x in row_hashes(batch.column(1), SHINGLE_WORDS)]
            values = [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(values, ["item_id", "n", "shingles"])

    items = benchmark.select(F.col(id_column).cast("long"), F.col(text_column))
    items = written(items.mapInArrow(run, "item_id long, n long, shingles binary").filter("n > 0").distinct(), "benchmark-items")
    blocks = -(-(items.agg(F.sum("n")).first()[0] or 0) // ITEM_SHINGLES)
    for block in range(blocks):
        part = items.filter(F.expr(f"pmod(xxhash64(shingles), {blocks}) = {block}"))
        if found := [(r["item_id"], np.frombuffer(r["shingles"], np.uint64)) for r in part.collect()]:
            yield found


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = PERCENT
) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment)`` for every item found in a document.

    An item is found when at least ``percent`` of its distinct 5-word shingles occur in the document. One
    of fewer words is a single shingle and found only in a document of the same words. Null and empty
    items or documents match nothing; repeated rows are reported as often as they occur.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    schema = "doc_id long, item_id long, n_shared long, n_item long, containment double"

    def scan(items: Items) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = item_search(items, percent)
            for batch in batches:
                rows = [(batch.column(0)[i].as_py(), items[k][0], n, len(items[k][1]), n / len(items[k][1])) for i, k, n in search(batch.column(1))]
                if rows:
                    types = [pa.int64()] * 4 + [pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "item_id", "n_shared", "n_item", "containment"])

        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        found = found.unionByName(texts.mapInArrow(scan(items), schema))
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` in which :func:`benchmark_leaks` finds no item, with all their columns."""

    def clean(items: Items) -> Callable[[], Callable[[pa.Array], list[bool]]]:
        def judge() -> Callable[[pa.Array], list[bool]]:
            search = item_search(items, percent)

            def run(texts: pa.Array) -> list[bool]:
                leaks = {row for row, _, _ in search(texts)}
                return [i not in leaks for i in range(len(texts))]

            return run

        return judge

    for items in item_blocks(benchmark):
        docs = keep_rows(docs, text_column, clean(items))
    return docs


def leaked_benchmark_items(spark, sf_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that occurs in one of the ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
