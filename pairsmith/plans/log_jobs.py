"""Reports and checks over what collection runs wrote, as functions of ``(spark, tables_dir)``.

The pair log, conversation log and failure lines are append-only records of
collection runs. Counts of distinct whole rows are taken after a first
aggregation over whole rows, which folds exact repeats map-side before any
shuffle, rather than with several ``count(distinct)`` at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions import json as J
from pairsmith.functions import text as T
from pairsmith.session import materialize, read_table, work_dir
from pairsmith.sources import jsonl


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def failure_kind(file_name: Column | str) -> Column:
    """'conversations', 'pairs' or 'other', from a failure file's name."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    last = F.regexp_extract(name, r"([^/]*)$", 1)
    fails = name.endswith("_fails.jsonl")
    return (
        F.when(fails & last.startswith("conversations-"), "conversations")
        .when(last.startswith("pairs-"), "pairs")
        .otherwise("other")
    )


def with_copies(df: DataFrame) -> DataFrame:
    """Whole distinct rows with ``_copies``, how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


# ----------------------------------------------------------------- reports

def read_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure lines decoded back to prompts, with their kind and whether they decode."""
    lines = _table(spark, tables_dir, "failure_lines")
    prompt = J.string_literal("line")
    return lines.select(
        "run_id", "file_name", failure_kind("file_name").alias("kind"), prompt.alias("prompt"),
        prompt.isNotNull().alias("valid"),
    )


def failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and kind: lines, valid lines, distinct decoded prompts, first and last write."""
    fails = _table(spark, tables_dir, "failure_lines").select(
        "run_id", failure_kind("file_name").alias("kind"), J.string_literal("line").alias("prompt"), "written_at"
    )
    return fails.groupBy("run_id", "kind").agg(
        F.count("*").alias("lines"),
        F.count("prompt").alias("valid"),
        F.count_distinct("prompt").alias("distinct_prompts"),
        F.min("written_at").alias("first_at"),
        F.max("written_at").alias("last_at"),
    )


def latest_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair log with one record per exact prompt: the one written by the latest run.

    Reruns append a new pair for a prompt answered before, so a dataset
    exported from the log would hold duplicates. Per prompt, the row with the
    highest run_id wins, then the latest written_at, then the smallest
    response and source. The choice is a ``min`` over a struct of negated
    run and time, combined map-side, so a prompt holding a third of the log
    costs one row per task in the shuffle. The records are written as pair
    JSON lines and returned with the run they came from.
    """
    log = _table(spark, tables_dir, "pair_log")
    best = F.min(
        F.struct(
            (-F.col("run_id")).alias("neg_run"),
            (-F.unix_micros("written_at")).alias("neg_time"),
            "response",
            "source",
            "model_settings",
            "prompt_len",
            "response_len",
            "run_id",
        )
    ).alias("b")
    chosen = log.groupBy("prompt").agg(best).select(
        "prompt", "b.response", "b.model_settings", "b.source", "b.prompt_len", "b.response_len", "b.run_id"
    )
    out = work_dir(spark, "latest_pairs")
    stored = materialize(chosen, out + "/table")
    jsonl.append_pairs(stored, out + "/pairs")  # a fresh folder, so it holds this export only
    return stored.select(
        "prompt", "response", F.col("model_settings.max_tokens").alias("max_tokens"), "source",
        "prompt_len", "response_len", "run_id",
    )


def latest_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversation log with one record per prompt_id: the one written by the latest run.

    Per prompt_id, the row with the highest run_id wins, then the latest
    written_at, then the smallest turns and source, chosen by a ``min`` over a
    struct combined map-side. The records are written as conversation JSON
    lines and returned with the run they came from.
    """
    log = _table(spark, tables_dir, "conversation_log")
    turns = ["prompt", "response", "follow_up", "follow_up_response", "source"]
    best = F.min(
        F.struct(
            (-F.col("run_id")).alias("neg_run"), (-F.unix_micros("written_at")).alias("neg_time"), *turns, "run_id"
        )
    ).alias("b")
    chosen = log.groupBy("prompt_id").agg(best).select("prompt_id", *[f"b.{c}" for c in turns], "b.run_id")
    out = work_dir(spark, "latest_conversations")
    stored = materialize(chosen, out + "/table")
    jsonl.append_conversations(stored, out + "/conversations")  # a fresh folder, so it holds this export only
    return stored


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair collection run: pairs, distinct prompts, repeated rows and recorded failures."""
    log = with_copies(_table(spark, tables_dir, "pair_log"))
    per_prompt = log.groupBy("run_id", "prompt").agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_distinct"))
    pairs = per_prompt.groupBy("run_id").agg(
        F.sum("_rows").alias("pairs"),
        F.count("*").alias("distinct_prompts"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
    )
    fails = (
        _table(spark, tables_dir, "failure_lines")
        .where(F.regexp_extract("file_name", r"([^/]*)$", 1).startswith("pairs-"))
        .groupBy("run_id")
        .agg(F.count("*").alias("failures"))
    )
    both = pairs.join(fails, "run_id", "full")
    return both.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["pairs", "distinct_prompts", "repeated_rows", "failures"]],
    )


def rerun_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts answered more than once: rows, runs, distinct responses, exact repeats."""
    log = with_copies(_table(spark, tables_dir, "pair_log").where(F.col("prompt_id").isNotNull()))
    return (
        log.groupBy("prompt_id")
        .agg(
            F.sum("_copies").alias("pairs"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("response").alias("distinct_responses"),
            (F.sum("_copies") - F.count("*")).alias("exact_repeats"),
        )
        .where(F.col("pairs") > 1)
        .select("prompt_id", F.col("pairs").cast("bigint"), "runs", "distinct_responses",
                F.col("exact_repeats").cast("bigint"))
    )


def conversation_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation run: rows, distinct prompts, empty second answers and sources, time span."""
    log = _table(spark, tables_dir, "conversation_log")
    return log.groupBy("run_id").agg(
        F.count("*").alias("conversations"),
        F.count_distinct("prompt_id").alias("distinct_prompts"),
        F.count_if(F.col("follow_up_response") == "").alias("empty_answers"),
        F.count_if(F.col("source") == "").alias("empty_sources"),
        F.min("written_at").alias("first_at"),
        F.max("written_at").alias("last_at"),
    )


def pair_source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair source: pairs, distinct prompts, empty responses, prompts at the cap, mean lengths."""
    log = _table(spark, tables_dir, "pair_log")
    return log.groupBy("source").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("prompt").alias("distinct_prompts"),
        F.count_if(F.col("response") == "").alias("empty_responses"),
        F.count_if(F.col("prompt_len") == T.MAX_PROMPT_CHARS).alias("at_cap"),
        F.avg("prompt_len").alias("avg_prompt_len"),
        F.avg("response_len").alias("avg_response_len"),
    )


def conversation_source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per conversation source: conversations, distinct prompts, empty turns and mean turn lengths."""
    log = _table(spark, tables_dir, "conversation_log")
    turns = ["prompt", "response", "follow_up", "follow_up_response"]
    return log.groupBy("source").agg(
        F.count("*").alias("conversations"),
        F.count_distinct("prompt").alias("distinct_prompts"),
        F.count_if(F.col("response") == "").alias("empty_responses"),
        F.count_if(F.col("follow_up") == "").alias("empty_follow_ups"),
        F.count_if(F.col("follow_up_response") == "").alias("empty_answers"),
        *[F.avg(T.text_length(t)).alias(f"avg_{t}_len") for t in turns],
    )


# Upper bounds (inclusive, in code points) of the prompt length buckets; longer prompts are over the cap.
LENGTH_BUCKETS = [(0, "0"), (63, "1-63"), (255, "64-255"), (1023, "256-1023"), (4095, "1024-4095"), (4096, "4096")]


def length_bucket(n: Column) -> Column:
    """The label of a length's bucket: 0, 1-63, 64-255, 256-1023, 1024-4095, 4096 or over_4096."""
    out = F.when(n > LENGTH_BUCKETS[-1][0], "over_4096")
    for upper, label in reversed(LENGTH_BUCKETS):
        out = F.when(n <= upper, label).otherwise(out)
    return out


def prompt_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null prompts per source and length bucket, to see how many the 4096 code point cap cuts."""
    prompts = _table(spark, tables_dir, "prompts").where(F.col("prompt").isNotNull())
    bucket = length_bucket(T.text_length("prompt"))
    return prompts.groupBy("source", bucket.alias("bucket")).agg(F.count("*").alias("prompts"))


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prompt source (null its own group): rows, nulls, distinct, blanks, over the cap, lengths."""
    prompts = _table(spark, tables_dir, "prompts").select("source", "prompt")
    n = T.text_length("prompt")
    return prompts.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("prompt").isNull()).alias("null_prompts"),
        F.count_distinct("prompt").alias("distinct_prompts"),
        F.count_if(T.is_blank("prompt")).alias("blanks"),
        F.count_if(n > T.MAX_PROMPT_CHARS).alias("over_cap"),
        F.min(n).alias("min_len"),
        F.avg(n).alias("avg_len"),
        F.max(n).alias("max_len"),
    )


def pair_issues(log: DataFrame) -> DataFrame:
    """One row per pair record and broken rule, with ``issue`` naming the rule."""
    rules = [
        ("length_mismatch", (F.col("prompt_len") != T.text_length("prompt"))
         | (F.col("response_len") != T.text_length("response"))),
        ("over_cap", T.text_length("prompt") > T.MAX_PROMPT_CHARS),
        ("control_chars", T.has_control_chars("prompt")),
        ("blank_prompt", T.is_blank("prompt")),
        ("missing_settings", F.col("model_settings").isNull() | F.col("model_settings.max_tokens").isNull()),
        ("empty_response", F.col("response") == ""),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return log.select("*", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("issue"))


def validate_pair_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken pair record rule, one row per record and rule."""
    return pair_issues(_table(spark, tables_dir, "pair_log")).select("run_id", "prompt_id", "written_at", "issue")


# -------------------------------------------------- files written and read

def write_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt records written twice to one folder (the second write replaces the first), read back."""
    prompts = _table(spark, tables_dir, "prompts")
    out = work_dir(spark, "write_prompts") + "/prompts"
    jsonl.write_prompts(prompts, out)
    jsonl.write_prompts(prompts, out)
    return jsonl.read_prompt_records(spark, out)


def append_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair records appended run by run, each run to its own folder in one write, then read back."""
    log = _table(spark, tables_dir, "pair_log")
    out = work_dir(spark, "append_pairs") + "/pairs"
    jsonl.append_pairs(log, out, by="run_id")
    back = jsonl.read_pairs(spark, out)
    return back.select(
        "prompt", "response", F.col("model_settings.max_tokens").alias("max_tokens"), "source", "prompt_len",
        "response_len",
    )


def append_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversation records appended run by run, each run to its own folder in one write, then read back."""
    log = _table(spark, tables_dir, "conversation_log")
    out = work_dir(spark, "append_conversations") + "/conversations"
    jsonl.append_conversations(log, out, by="run_id")
    return jsonl.read_conversations(spark, out)
