"""Console preview of the live tick stream: the first ticks of every micro-batch.

Each stream micro-batch holds whole arrival batches, so the preview of a
batch is complete when its micro-batch is. Every micro-batch's preview is
printed and also stored under its epoch id; a retried epoch overwrites its
own folder, so the stored preview holds each row once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import decode
from tickwise.operators.quotes import tick_preview
from tickwise.streaming.events import watch_lines

PREVIEW_ROWS = 10


def start_tick_preview(
    spark: SparkSession,
    ticks_folder: str,
    output: str,
    checkpoint: str,
    trigger: dict,
    max_files_per_trigger: int | None = None,
    n: int = PREVIEW_ROWS,
    show: bool = True,
    file_format: str = "parquet",
):
    ticks = decode.accepted_ticks(decode.decode_ticks(watch_lines(spark, ticks_folder, max_files_per_trigger, file_format)))

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        preview = tick_preview(batch, n).orderBy("batch_id", "rank")
        preview.write.mode("overwrite").parquet(os.path.join(output, f"epoch={epoch_id}"))
        if show:
            for row in stored_preview(spark, os.path.join(output, f"epoch={epoch_id}")).toLocalIterator():  # a part at a time
                print(*row, sep="\t")

    return (
        ticks.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stored_preview(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("epoch")
