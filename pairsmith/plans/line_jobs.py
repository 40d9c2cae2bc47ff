"""Jobs over raw prompt lines (JSON Lines drops), as functions of ``(spark, tables_dir)``.

Lines are parsed once into a VARIANT on the JVM (see :mod:`pairsmith.functions.json`);
every check reads that value, so no Python runs here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsmith.functions import json as J
from pairsmith.operators import prepare as P
from pairsmith.operators.compute import spread
from pairsmith.session import read_table, work_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw prompt lines, spread over the task slots if they scan as fewer partitions."""
    return spread(read_table(spark, tables_dir, "prompt_lines"))


def read_prompt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's kind (malformed, not_object, absent or the JSON type of 00) and 00 string."""
    parsed = P.parse_prompt_lines(_lines(spark, tables_dir).select("line_id", "line"))
    prompt = F.when(F.col("kind") == "string", J.as_string(J.field("record", J.PROMPT_KEY)))
    return parsed.select("line_id", "kind", prompt.alias("prompt"))


def validate_prompt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every line with its first failing reason.

    One pass writes both sides (``decision=accepted`` and ``decision=rejected``);
    the lines per reason are then counted from the stored lines.
    """
    judged = P.validate_prompt_lines(_lines(spark, tables_dir).select("line_id", "file_name", "batch_no", "line"))
    judged = judged.drop("record")
    run = work_dir(spark, "validate_prompt_lines")
    decision = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    # One pass writes both outputs: decision=accepted/ and decision=rejected/.
    decided = judged.withColumn("decision", decision)
    decided.write.partitionBy("decision").parquet(run + "/lines")
    stored = spark.read.schema(decided.schema).parquet(run + "/lines")
    reject_counts(stored).write.parquet(run + "/reason_counts")
    return stored.select("line_id", "reject_reason", "prompt")


def reject_counts(judged: DataFrame) -> DataFrame:
    """Lines per reject reason (null for accepted)."""
    return judged.groupBy("reject_reason").agg(F.count("*").alias("lines"))


def require_prompt(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Lines that are JSON objects with a 00 key, and the type of its value; ``strict`` stops at any other line."""
    return P.require_prompt(_lines(spark, tables_dir).select("line_id", "line"), strict=strict).select("line_id", "kind")


def require_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are objects whose 00 is a JSON string, with the decoded string."""
    return P.require_string(_lines(spark, tables_dir).select("line_id", "line")).select("line_id", "prompt")


def default_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source of each JSON object line; the file name when the key is absent."""
    df = P.default_source(_lines(spark, tables_dir).select("line_id", "file_name", "line"), "file_name")
    return df.select("line_id", "source")


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of each JSON object line: sorted distinct key names, their count, has_source."""
    parsed = P.parse_prompt_lines(_lines(spark, tables_dir).select("line_id", "line"))
    objects = parsed.where(F.col("kind").isin("absent", "string", "number", "boolean", "null", "array", "object"))
    keys = J.object_keys("record")
    return objects.select(
        "line_id",
        keys.alias("keys"),
        F.size(keys).alias("n_keys"),
        F.array_contains(keys, "source").alias("has_source"),
    )


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records (lines that are one JSON object), all lines, and lines that are not objects."""
    parsed = P.parse_prompt_lines(_lines(spark, tables_dir).select("line"))
    is_object = ~F.col("kind").isin("malformed", "not_object")
    return parsed.agg(
        F.count_if(is_object).alias("records"),
        F.count("*").alias("lines"),
        F.count_if(~is_object).alias("bad_lines"),
    )


def drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop: files, lines, accepted, rejects per reason, the earliest arrival and late lines.

    A line is late if it is stamped earlier than the latest line of an earlier drop.
    """
    lines = _lines(spark, tables_dir).select("line_id", "file_name", "batch_no", "line", "arrived_at")
    latest = lines.groupBy("batch_no").agg(F.max("arrived_at").alias("latest"))  # one row per drop
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select("batch_no", F.max("latest").over(earlier).alias("latest_before"))
    judged = P.validate_prompt_lines(lines).join(latest, "batch_no", "left")
    reason = F.col("reject_reason")
    counts = [F.count_if(reason == r).alias(r) for r in J.REJECT_REASONS]
    return judged.groupBy("batch_no").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        *counts,
        F.min("arrived_at").alias("first_at"),
        F.count_if(F.col("arrived_at") < F.col("latest_before")).alias("late_lines"),
    )
