"""Writers for headerless, unquoted delimited text.

``DataFrame.write.csv`` quotes fields that contain the separator or quotes,
so lines are built with :func:`tickwise.functions.records.format_records` and
written with ``write.text``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwise.functions.records import format_records
from tickwise.session import checkpoint_dir


def as_lines(df: DataFrame, columns: Sequence[str], sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """One ``value`` line per row (plus any ``keep`` columns, e.g. for partitioning)."""
    return df.select(*keep, format_records(columns, sep).alias("value"))


def write_lines(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write a ``value`` column as text files, optionally one folder per partition value.

    With ``partition_by`` only partition values that occur get a folder.
    ``compression`` is a Hadoop text codec name such as ``gzip``.
    """
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def write_single_file(lines: DataFrame, target_file: str) -> None:
    """Publish a ``value`` column as exactly one text file at ``target_file``.

    The rows go to one task for the final write only (``repartition(1)``: what made them stays parallel); the
    file is written to a staging folder beside the target and renamed into
    place, so readers watching the target's folder never see a partial file.
    """
    spark = lines.sparkSession
    parent = os.path.dirname(target_file.rstrip("/")) or "."
    staging = os.path.join(parent, f"_staging-{uuid.uuid4().hex}")
    lines.repartition(1).write.text(staging)
    fs, staging_path = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _, target = _hadoop_fs(spark, target_file)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not publish {target_file}")
    fs.delete(staging_path, True)  # the staging folder was created above, in this call
    # A checksumming file system moves the part file's hidden checksum along; it
    # was written by this call too, and the published folder should hold one file.
    _, checksum = _hadoop_fs(spark, os.path.join(parent, f".{os.path.basename(target_file.rstrip('/'))}.crc"))
    if fs.exists(checksum):
        fs.delete(checksum, False)


def job_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's files under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex}")


def read_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line, as :func:`write_lines` ends them (a lone carriage return is text)."""
    return spark.read.text(path, lineSep="\n")


__all__ = ["as_lines", "write_lines", "write_single_file", "job_output_dir", "path_exists", "read_lines_text"]
