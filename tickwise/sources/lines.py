"""Line tables of the three watched folders (ticks, rules, portfolios).

Each row is one text line of a dropped file: ``file``, ``line_no``,
``arrived_at`` (when the file appeared) and the raw ``line``. A file that was
captured twice shows up as rows identical in every column; those count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.batches import batch_id_of
from tickwise.tables import read_table

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

TICK_LINES = "tick_lines"
RULE_LINES = "rule_lines"
PORTFOLIO_LINES = "portfolio_lines"


def with_batch(lines: DataFrame) -> DataFrame:
    """Attach the micro-batch of each line's arrival."""
    return lines.withColumn("batch_id", batch_id_of(F.col("arrived_at")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file, line_no)``; copies of a doubly captured file collapse.

    Few lines have copies, so lines are dealt out before they are compared: sorting them where they are read
    would hold a whole input split in memory and drop next to nothing.
    """
    return lines.repartition("file", "line_no").dropDuplicates(["file", "line_no"])


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A line table with its micro-batch attached (copies not yet removed)."""
    df = read_table(spark, root, name).select("file", F.col("line_no").cast("int"), "arrived_at", "line")
    return with_batch(df)


def last_batch(*line_tables: DataFrame) -> DataFrame:
    """One-row frame with ``L``: the greatest micro-batch seen in any of the tables."""
    parts = [t.select(F.max("batch_id").alias("last_batch")) for t in line_tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(F.max("last_batch").alias("last_batch"))
