"""Merge drops of prompt files into one stored, deduplicated prompt table.

The table holds one row per distinct accepted prompt (exact 00 string): its
first line and drop, the source of that line, the last drop it appeared in,
and how many lines carried it.

Each drop is summed up to one row per prompt and stored in a folder of its own,
any number of drops in one write. Merging a drop again replaces its folder with
the same rows, so it changes nothing. The table is one aggregation over those
folders; least first line, greatest last drop and sum of lines are the same in
whatever order drops are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators import prepare as P
from pairsmith.session import read_table, work_dir

SUMMARY = "prompt string, first struct<batch_no: bigint, line_id: bigint, source: string>, times_seen bigint, batch_no bigint"


def merge_drops(lines: DataFrame, table: str) -> None:
    """Merge all drops that ``lines`` (``line_id``, ``batch_no``, ``line``) holds into ``table``, whole drops only."""
    accepted, _ = P.split_rejects(P.validate_prompt_lines(lines.select("line_id", "batch_no", "line")).drop("record"))
    first = F.min(F.struct("batch_no", "line_id", "source")).alias("first")
    summed = accepted.groupBy("batch_no", "prompt").agg(first, F.count("*").alias("times_seen"))
    writer = summed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_no").parquet(table)


def prompt_table(spark: SparkSession, table: str) -> DataFrame:
    """The table as of its latest merge: one row per prompt."""
    merged = spark.read.schema(SUMMARY).parquet(table).groupBy("prompt").agg(
        F.min("first").alias("first"), F.max("batch_no").alias("last_batch"), F.sum("times_seen").alias("times_seen")
    )
    return merged.select(
        "prompt", F.col("first.line_id").alias("first_line_id"), F.col("first.batch_no").alias("first_batch"), "last_batch",
        "times_seen", F.col("first.source").alias("source"),
    )


def upsert_prompt_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the earlier half of the drops, then the later half, then the first drop again (which changes nothing)."""
    lines = read_table(spark, tables_dir, "prompt_lines")
    table = work_dir(spark, "prompt_drops")
    first, middle = lines.agg(F.min("batch_no"), F.floor(F.avg("batch_no"))).first()
    for drops in (F.col("batch_no") <= middle, F.col("batch_no") > middle, F.col("batch_no") == first):
        merge_drops(lines.where(drops), table)
    return prompt_table(spark, table)
