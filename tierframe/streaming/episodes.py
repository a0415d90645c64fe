"""Stretches of talk, kept up to date while speaker turns arrive.

Every micro-batch joins its own turns into stretches and adds them to a table.  Joining
the table's stretches again gives the stretches of all turns, whatever the order of
arrival, so the stream needs no state beside its progress: a late turn joins two episodes
when the table is read.  A batch that is repeated after a stop replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierframe.functions.time import seconds_to_us
from tierframe.operators.turns import join_episodes

PAUSE_US = 5_000_000


def single_turns(turns: DataFrame) -> DataFrame:
    """Delivered speaker turns of positive length, each a stretch of talk of its own."""
    start, end = seconds_to_us(F.col("start_s")), seconds_to_us(F.col("end_s"))
    return turns.where("start_s < end_s").select(
        "recording_id", start.alias("start_us"), end.alias("end_us"), F.lit(1).cast("long").alias("n_turns"), F.array("speaker").alias("speakers")
    )


def episodes(stretches: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """``recording_id, start_us, end_us, n_turns, n_speakers`` of each episode."""
    joined = join_episodes(stretches, pause_us)
    return joined.select("recording_id", "start_us", "end_us", "n_turns", F.size("speakers").cast("long").alias("n_speakers"))


def run_episodes(turns: DataFrame, out_dir: str, checkpoint: str, pause_us: int = PAUSE_US) -> DataFrame:
    """Take in every turn of the stream ``turns`` that is there and return the episodes
    of all turns so far."""
    spark, table = turns.sparkSession, f"{out_dir.rstrip('/')}/stretches"
    # An empty part gives the table its columns before the first delivery.
    single_turns(spark.createDataFrame([], turns.schema)).write.mode("overwrite").parquet(f"{table}/batch=-1")

    def publish(batch: DataFrame, batch_id: int) -> None:
        join_episodes(single_turns(batch), pause_us).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = turns.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    query.trigger(availableNow=True).start().awaitTermination()
    return episodes(spark.read.parquet(table).drop("batch"), pause_us)
