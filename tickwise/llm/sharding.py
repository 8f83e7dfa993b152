"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of the documents' hashed ids. All documents start in one bucket;
only buckets beyond the byte limit are split on one more bit, so shards have prefixes of different
length, and a document's shard follows from its id alone. The directory is computed from byte sums per
hash prefix, never from single documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import scratch_path, written

SHARD_BYTES = 32 << 20
_EXTRA_BITS = 5  # the directory starts with so many bits more than shards of equal size would need


def _prefix(bits: int) -> Column:
    """The first bits of the hash, as a number."""
    return F.shiftrightunsigned("hash", 64 - bits)


def shard_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``(bits, prefix, shard)``: the shard of all documents whose hash has that prefix of that many bits.

    ``sizes`` has ``hash`` and ``bytes``. A prefix whose documents all have one hash can't be split; it is a
    shard of its own, whatever its size.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(62, max(1, math.ceil(math.log2(max(1, total / limit))) + _EXTRA_BITS))
    done, open_, above = None, sizes, 0
    while True:
        cells = written(
            open_.groupBy(_prefix(bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")), "shard-cells"
        )
        buckets = (
            cells.select("*", F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("depth"))
            .groupBy("depth", F.call_function("shiftrightunsigned", "prefix", (bits - F.col("depth")).cast("int")).alias("bucket"))
            .agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
            .filter((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
        )
        inside = F.call_function("shiftrightunsigned", "prefix", (bits - F.col("depth")).cast("int")) == F.col("bucket")
        cut = (
            cells.select("prefix", F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("depth"))
            .join(buckets.select(F.col("depth").alias("d"), "bucket"), (F.col("depth") == F.col("d")) & inside)
            .groupBy("prefix")
            .agg(F.min("depth").alias("depth"))  # the shortest prefix that fits
        )
        label = F.concat(F.lit("s"), F.expr(f"left(lpad(bin(prefix), {bits}, '0'), depth)"))
        level = written(cut.select(F.lit(bits).alias("bits"), "prefix", label.alias("shard")), "shard-directory")
        done = level if done is None else done.unionByName(level)
        rest = cells.join(level, "prefix", "left_anti").select("prefix")
        if bits == 63 or rest.isEmpty():
            return done
        open_ = open_.withColumn("prefix", _prefix(bits)).join(rest, "prefix", "left_semi").drop("prefix")
        above, bits = bits + 1, min(63, bits + 8)


def write_shards(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` with all columns to ``path``, a folder ``shard=...`` for each shard.

    A document counts with the bytes of its text and 16 more. Rows that repeat an id stay together, as do
    those without one; a shard exceeds the limit only if all its rows share one id. The rows lie in a
    struct column ``row``, so their column names can't clash with the shard's.
    """
    hashed = F.xxhash64(F.col(id_column))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 16
    directory = shard_directory(written(docs.select(hashed.alias("hash"), size.alias("bytes")), "document-sizes"), limit)
    rows = docs.select(F.struct("*").alias("row"), hashed.alias("hash"))
    levels = [r["bits"] for r in directory.select("bits").distinct().collect()]  # one, but for oversized prefixes
    shard = F.lit(None).cast("string")
    for bits in sorted(levels):
        level = directory.filter(F.col("bits") == bits).select(F.col("prefix").alias(f"prefix{bits}"), F.col("shard").alias(f"shard{bits}"))
        rows = rows.join(level, _prefix(bits) == F.col(f"prefix{bits}"), "left")
        shard = F.coalesce(shard, F.col(f"shard{bits}"))
    rows = rows.select("row", shard.alias("shard")).hint("rebalance", "shard")  # splits large shards into several files
    rows.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """``(row, shard)`` from the files that :func:`write_shards` made of ``docs``."""
    schema = docs.select(F.struct("*").alias("row"), F.lit("").alias("shard")).schema
    return docs.sparkSession.read.schema(schema).parquet(path)


def document_shards(spark, sf_dir: str) -> DataFrame:
    """``documents`` written as shards of 32 MiB of text at most; the shard of each one, as read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = scratch_path(spark, "shards")
    write_shards(docs, path)
    return read_shards(docs, path).select("row.doc_id", "shard", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("text_bytes"))
