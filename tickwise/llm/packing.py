"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, of which the first may be shorter; only these
remainders have to share. Their sizes form a histogram with one row per length, whatever the corpus.
Bin completion works on that histogram: the largest remaining piece is put down and completed by the
undominated fillings of the room it leaves, each repeated as often as the counts allow.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.encode import encoder
from tickwise.llm.storage import written

SEQUENCE_LENGTH = 1024
END_ID = 2
_SALTS = 64  # pieces of one length are numbered in so many groups


def _pieces(tokenizer: str, capacity: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.uint32(end_id).tobytes()
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                n, at = len(ids) // 4, 0
                for piece in range(-(-n // capacity)):
                    length = (n - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((doc, piece, at, length, ids[4 * at : 4 * (at + length)]))
                    at += length
                size += len(ids)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def completions(counts: np.ndarray, room: int, limit: int = 3, steps: int = 300) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room`` from the remaining sizes, least waste first, larger pieces first.

    A filling that leaves room for another piece is dominated by the one that takes it in, and so is one
    whose piece could give way to a larger one that fits. The search looks at no more than ``steps``
    partial fillings and drops those that can't waste less than the worst one kept.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    left = counts.copy()
    chosen: list[int] = []

    def following(room: int, most: int) -> Iterator[int]:
        sizes = np.flatnonzero(left[1 : min(room, most) + 1])[::-1] + 1
        if not len(sizes) and not left[1 : room + 1].any():  # nothing fits any more: not dominated
            found.append((room, tuple(chosen)))
            found.sort(key=lambda x: (x[0], len(x[1])))
            del found[limit:]
        return iter(sizes.tolist())

    levels = [following(room, room)]  # one per piece put down: a filling may have as many as it has room
    while levels:
        size = next(levels[-1], None)
        if size is None:
            levels.pop()
            if chosen:
                room += chosen[-1]
                left[chosen.pop()] += 1
            continue
        steps -= 1
        if steps < 0 and found or len(found) == limit and found[-1][0] == 0:
            break
        left[size] -= 1
        room -= size
        chosen.append(size)
        levels.append(following(room, size))
    return [x[1] for x in found] or [()]


def fill_sequences(counts: np.ndarray, capacity: int, nodes: int = 4000) -> list[tuple[tuple[int, ...], int]]:
    """``(piece sizes, repetitions)`` that use up ``counts`` (pieces by size) in as few sequences as found.

    Depth-first branch and bound: the least wasteful completion is followed first, so the first leaf is
    the best-fit solution; branches that can't beat the incumbent by their total size are cut.
    """
    best: list[tuple[tuple[int, ...], int]] = []
    fewest = None
    sizes = np.arange(len(counts))
    lower = -(-int((counts * sizes).sum()) // capacity)
    stack: list = [(counts.astype(np.int64), 0, None)]
    while stack and (fewest is None or fewest > lower and nodes > 0):
        left, used, path = stack.pop()
        nodes -= 1
        if fewest is not None and used + -(-int((left * sizes).sum()) // capacity) >= fewest:
            continue
        present = np.flatnonzero(left)
        if not len(present):
            fewest, best = used, []
            while path:
                best.append(path[0])
                path = path[1]
            continue
        largest = int(present[-1])
        left[largest] -= 1
        options = completions(left, capacity - largest)
        left[largest] += 1
        for option in reversed(options):
            filling = (largest, *option)
            need = np.bincount(filling, minlength=len(left))
            times = int((left[need > 0] // need[need > 0]).min())
            stack.append((left - times * need, used + times, ((filling, times), path)))
    return best[::-1]


def _places(fillings: list[tuple[tuple[int, ...], int]], offsets: np.ndarray, salts: int) -> Callable:
    """Piece number within its length -> sequence and offset."""
    slots: dict[int, list[tuple[int, int, int, list[int]]]] = {}
    taken: dict[int, int] = {}
    first = 0
    for filling, times in fillings:
        at: dict[int, list[int]] = {}
        for size, offset in zip(filling, np.cumsum((0, *filling))):
            at.setdefault(size, []).append(int(offset))
        for size, places in at.items():
            begin = taken.get(size, 0)
            slots.setdefault(size, []).append((begin, first, len(places), places))
            taken[size] = begin + times * len(places)
        first += times

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = frame["number"].to_numpy() - 1 + offsets[frame["length"].to_numpy() * salts + frame["salt"].to_numpy()]
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            lengths = frame["length"].to_numpy()
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                begins = np.array([x[0] for x in slots[size]])
                which = np.searchsorted(begins, number[rows], "right") - 1
                for k in np.unique(which).tolist():
                    begin, base, each, places = slots[size][k]
                    own = rows[which == k]
                    sequence[own] = base + (number[own] - begin) // each
                    offset[own] = np.array(places)[(number[own] - begin) % each]
            yield pd.DataFrame({"row": frame["row"], "sequence_id": sequence, "offset": offset})

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)``, one row per piece of a document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers; the end id closes
    every document, so null and empty texts are one piece of length 1. Rows that repeat an id, or have
    none, are packed like any other row.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    pieces = written(
        texts.mapInArrow(_pieces(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length int, ids binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "token-pieces",
    )
    shared = pieces.filter(F.col("length") < capacity).select("row", "length", F.expr(f"CAST(pmod(xxhash64(row), {_SALTS}) AS INT)").alias("salt"))
    sizes = np.zeros((capacity, _SALTS), np.int64)
    for length, salt, n in shared.groupBy("length", "salt").count().collect():  # capacity x salts rows at most
        sizes[length, salt] = n
    offsets = (np.cumsum(sizes, axis=1) - sizes).ravel()
    numbered = shared.withColumn("number", F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")))
    placed = numbered.mapInPandas(
        _places(fill_sequences(sizes.sum(axis=1), capacity), offsets, _SALTS), "row long, sequence_id long, offset long"
    )
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return (
        pieces.filter(F.col("length") < capacity).join(placed, "row").select(columns)
        .unionByName(  # a full piece is a sequence of its own, with a number below zero
            pieces.filter(F.col("length") == capacity)
            .withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).select(columns)
        )
    )


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 1024 byte-level BPE tokens, each piece with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
