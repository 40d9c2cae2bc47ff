"""Jobs that make the most of answers already at hand, as functions of ``(spark, tables_dir)``.

They take pairs out of answered transcripts, grow, repair and publish what
collection runs logged, and show which prompts keep failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions import json as J
from pairsmith.functions import text as T
from pairsmith.models import DigestModel
from pairsmith.operators import prepare as P
from pairsmith.operators.compute import compute_once
from pairsmith.plans import collect
from pairsmith.session import materialize, read_table, work_dir
from pairsmith.sources import jsonl

DIALOGUE = ["prompt", "response", "follow_up", "follow_up_response", "source"]


def transcripts_to_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answered question of the tagged transcripts as a pair with its original answer.

    Redelivered transcripts count once. Those lacking text or source are
    quarantined with their status in the job's run folder.
    """
    transcripts = read_table(spark, tables_dir, "transcripts").select("transcript_id", "text", "metadata")
    kept, rejected = P.project_transcript(transcripts)
    rejected.dropDuplicates(["transcript_id"]).write.parquet(work_dir(spark, "transcripts_to_pairs") + "/rejects")
    pairs = P.transcript_exchanges(kept.dropDuplicates(["transcript_id"]))
    return pairs.select(
        "transcript_id", "exchange_no", "prompt", "response", "source",
        T.text_length("prompt").alias("prompt_len"), T.text_length("response").alias("response_len"),
    )


def reanswer_transcripts(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Every question of the tagged transcripts with the model's new answer, one row per question.

    Questions and new answers are also written as whole conversations, in JSON lines.
    """
    transcripts = read_table(spark, tables_dir, "transcripts")
    out = work_dir(spark, "reanswer_transcripts") + "/conversations"
    records = collect.reanswer_transcripts(transcripts, DigestModel() if model is None else model, out).records
    exchanges = F.posexplode(F.arrays_zip("questions", "responses")).alias("at", "exchange")
    return records.select("transcript_id", "source", exchanges).select(
        "transcript_id",
        (F.col("at") + 1).cast("bigint").alias("exchange_no"),
        F.col("exchange.questions").alias("prompt"),
        F.col("exchange.responses").alias("response"),
        "source",
    )


def extend_pairs(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Conversations grown from the pair log, with two calls for each distinct pair."""
    log = read_table(spark, tables_dir, "pair_log")
    out = work_dir(spark, "extend_pairs") + "/conversations"
    return collect.extend_pairs(log, DigestModel() if model is None else model, out).records.select(*DIALOGUE)


def publish_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dialogue per sanitized prompt from both logs, also written as JSON lines.

    A conversation is preferred to a pair, then the latest record. Records with
    a blank message are left out. The choice is a ``min`` over a struct, so the
    copies of a hot prompt are combined before the shuffle.
    """
    records = _dialogues(read_table(spark, tables_dir, "conversation_log"), DIALOGUE[:4]).unionByName(
        _dialogues(read_table(spark, tables_dir, "pair_log"), DIALOGUE[:2])
    )
    order = [
        F.col("follow_up").isNull().alias("is_pair"),
        (-F.unix_micros("written_at")).alias("age"),
        (-F.col("run_id")).alias("run"),
    ]
    best = records.groupBy("prompt").agg(F.min(F.struct(*order, *DIALOGUE[1:])).alias("best"))
    out = work_dir(spark, "publish_dataset")
    stored = materialize(best.select("prompt", *[f"best.{c}" for c in DIALOGUE[1:]]), out + "/table")
    jsonl.write_dialogues(stored, out + "/dataset")
    return stored


def _dialogues(log: DataFrame, messages: list[str]) -> DataFrame:
    """A log's records with sanitized prompts and no blank message; turns that it lacks are null."""
    missing = {c: F.lit(None).cast("string") for c in DIALOGUE if c not in log.columns}
    rows = log.withColumns(missing).select(*DIALOGUE, "written_at", "run_id")
    rows = compute_once(rows, {"prompt": T.sanitize("prompt")})
    for message in messages:
        rows = rows.where(~T.is_blank(message))
    return rows


def repair_pair_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair log with sanitized prompts, true lengths, sources restored and repeated lines removed.

    An empty source is taken from the prompt table. Only rows that lack one are
    joined, so the rest of the log is not shuffled for it. The repaired records
    are also written as pair JSON lines.
    """
    log = read_table(spark, tables_dir, "pair_log")
    log = log.withColumn("max_tokens", F.col("model_settings.max_tokens"))
    sources = read_table(spark, tables_dir, "prompts").select("prompt_id", F.col("source").alias("known"))
    lost = (F.col("source") == "") & F.col("prompt_id").isNotNull()
    restored = log.where(lost).join(sources, "prompt_id", "left").withColumn("source", F.coalesce("known", "source"))
    whole = log.where(~F.coalesce(lost, F.lit(False))).unionByName(restored.drop("known"))
    clean = compute_once(whole, {"prompt": T.sanitize("prompt")})
    repaired = clean.select(
        "run_id", "prompt_id", "prompt", "response", "max_tokens", "source",
        T.text_length("prompt").alias("prompt_len"), T.text_length("response").alias("response_len"), "written_at",
    ).distinct()
    out = work_dir(spark, "repair_pair_log")
    stored = materialize(repaired, out + "/table")
    settings = F.when(F.col("max_tokens").isNotNull(), F.struct("max_tokens"))
    jsonl.append_pairs(stored.withColumn("model_settings", settings), out + "/pairs")
    return stored


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failed prompt, the attempts after its first failure and whether one of them succeeded.

    Prompts are compared as they are sent, sanitized. Repeated rows of a log
    are one attempt. Attempts are first counted per prompt and time, before
    they meet the first failures.
    """
    failures = read_table(spark, tables_dir, "failure_lines").distinct().select(
        J.string_literal("line").alias("prompt"), "written_at", F.lit(0).alias("good")
    )
    logs = [
        read_table(spark, tables_dir, name).distinct().select("prompt", "written_at", F.lit(1).alias("good"))
        for name in ("pair_log", "conversation_log")
    ]
    attempts = compute_once(failures.unionByName(logs[0]).unionByName(logs[1]), {"prompt": T.sanitize("prompt")})
    counted = attempts.where(F.col("prompt").isNotNull()).groupBy("prompt", "written_at").agg(
        F.count("*").alias("n"), F.min("good").alias("worst"), F.max("good").alias("best")
    )
    counted = materialize(counted, work_dir(spark, "retry_outcomes") + "/attempts")
    failed = counted.where("worst = 0").groupBy("prompt").agg(F.min("written_at").alias("since"))
    later = F.col("written_at") > F.col("since")
    return failed.join(counted, "prompt").groupBy("prompt").agg(
        F.coalesce(F.sum(F.when(later, F.col("n"))), F.lit(0)).cast("bigint").alias("retries"),
        F.max(later & (F.col("best") == 1)).alias("succeeded"),
    )
