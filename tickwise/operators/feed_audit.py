"""What the files of the tick feed brought: re-sent ticks, late ones, and quotes that old ticks overwrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_TICK = ["seq", "symbol", "price", "volume"]


def tick_file_audit(decoded: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(file, batch_id, lines, rejected, repeated, late, stale_quotes)`` per file and batch.

    ``decoded`` holds each line once. A tick is repeated if an earlier batch had an equal one, and late if
    it isn't but its ``seq`` is below one that its symbol had in an earlier batch. A quote is stale if such
    an old tick became its batch's quote. Windows are per symbol over one row per batch, and over equal
    ticks; ticks meet the former by symbol and batch, so a heavily traded symbol is spread over all batches.
    """
    ticks = decoded.filter("accepted").select("file", "batch_id", *_TICK)
    first_batch = F.min("batch_id").over(Window.partitionBy(*_TICK))
    before = Window.partitionBy("symbol").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = ticks.groupBy("symbol", "batch_id").agg(F.max("seq").alias("newest")).withColumn("newest", F.max("newest").over(before))
    quoted = quotes.select("symbol", "batch_id", F.struct("seq", "price", "volume").alias("quote"))
    old = F.coalesce(F.col("seq") < F.col("newest"), F.lit(False))
    repeated = F.col("repeated")
    judged = (
        ticks.withColumn("repeated", first_batch < F.col("batch_id"))
        .join(newest.join(quoted, ["symbol", "batch_id"]), ["symbol", "batch_id"])
        .groupBy("file", "batch_id", "symbol")
        .agg(
            F.count_if(repeated).alias("repeated"),
            F.count_if(~repeated & old).alias("late"),
            F.max((old & (F.struct("seq", "price", "volume") == F.col("quote"))).cast("bigint")).alias("stale_quotes"),
        )
        .groupBy("file", "batch_id")
        .agg(*[F.sum(c).alias(c) for c in ("repeated", "late", "stale_quotes")])
    )
    lines = decoded.groupBy("file", "batch_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("accepted")).alias("rejected"))
    return lines.join(judged, ["file", "batch_id"], "left").na.fill(0).select(
        "file", "batch_id", "lines", "rejected", "repeated", "late", "stale_quotes"
    )
