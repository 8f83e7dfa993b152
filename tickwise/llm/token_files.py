"""Token-id files: ids in ascending document order, stored as compressed byte planes.

A file row holds whole documents. Their ids are cut into blocks of a fixed number of ids, each block is
transposed so that equal-ranking bytes of all its ids lie together, and every such plane is compressed
with zstandard on its own: the high bytes of token ids hardly vary and shrink to almost nothing. Rows
are Parquet rows, so any store that Spark writes to can hold them and failed tasks leave nothing
behind. Beside them lies an index with the global position of every row's first id.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.encode import encoder
from tickwise.llm.storage import scratch_path

BLOCK_IDS = 1 << 16
ROW_IDS = 1 << 20  # a row is closed at the first document end from here on

_ROW = "part int, number int, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<array<binary>>"


def to_planes(ids: bytes, block: int = BLOCK_IDS) -> list[list[bytes]]:
    """Compressed byte planes, lowest byte first, of each block of little-endian 32-bit ids."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=1)
    values = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [[packer.compress(plane.tobytes()) for plane in values[i : i + block].T] for i in range(0, len(values), block)]


def from_planes(blocks: list[list[bytes]]) -> bytes:
    """The ids that :func:`to_planes` got."""
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    return b"".join(np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes], axis=1).tobytes() for planes in blocks)


def _rows(tokenizer: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(tokenizer), np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.binary()))]
        names = ["part", "number", "n_ids", "doc_ids", "lengths", "blocks"]
        docs: list = []
        texts: list[bytes] = []
        size = number = 0

        def row() -> pa.RecordBatch:
            values = [part, number, size // 4, docs, [len(x) // 4 for x in texts], to_planes(b"".join(texts))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1])
                if size >= 4 * ROW_IDS:
                    yield row()
                    docs, texts, size, number = [], [], 0, number + 1
        if docs:
            yield row()

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ids of all texts, each closed by ``end_id``, to ``path/ids`` and their index to ``path/index``.

    Null and empty texts consist of the end id. Rows without an id come first; rows that repeat one
    stay together in any order.
    """
    ordered = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("doc").sortWithinPartitions("doc")
    ordered.mapInArrow(_rows(tokenizer, end_id), _ROW).write.option("compression", "none").parquet(f"{path}/ids")
    spark = docs.sparkSession
    rows = spark.read.schema(_ROW).parquet(f"{path}/ids").select("part", "number", "n_ids")
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # one row per partition of the write
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    index = rows.withColumn("ahead", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part")
    index.select("part", "number", (F.col("base") + F.col("ahead")).alias("first_id"), "n_ids").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files; ``start`` counts all ids before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["blocks"])
                ends = np.cumsum([0, *row["lengths"]])
                parts = [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["first_id"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()), pa.array(parts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    rows = spark.read.schema(_ROW).parquet(f"{path}/ids")
    index = spark.read.schema("part int, number int, first_id long, n_ids long").parquet(f"{path}/index").drop("n_ids")
    return rows.join(index, ["part", "number"]).select("doc_ids", "lengths", "blocks", "first_id").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_contents(spark, sf_dir: str) -> DataFrame:
    """``documents`` written as token files and read back: position, length and checksum of each one's ids."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
