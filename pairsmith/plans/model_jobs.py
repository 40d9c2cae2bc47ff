"""Jobs that call the model, as functions of ``(spark, tables_dir)``.

Each reads the named Parquet tables from ``tables_dir``, writes its records,
failures, quarantine and results under a fresh folder of the session's shared
root (:func:`pairsmith.session.work_dir`), and returns the succeeded rows.
``model`` defaults to the offline :class:`~pairsmith.models.DigestModel`;
pass any factory ``settings -> (str -> str)`` to use a real one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions import json as J
from pairsmith.functions import text as T
from pairsmith.models import DigestModel
from pairsmith.operators import generate as G
from pairsmith.operators import prepare as P
from pairsmith.operators.compute import compute_once, spread
from pairsmith.operators.shards import assign_shards
from pairsmith.plans import collect as C
from pairsmith.session import read_table, work_dir
from pairsmith.sources import jsonl

PAIR_COLUMNS = ["prompt", "response", "max_tokens", "source", "prompt_len", "response_len"]
CONVERSATION_COLUMNS = ["prompt_id", "prompt", "response", "follow_up", "follow_up_response", "source"]


def _model(model):
    return DigestModel() if model is None else model


def collect_pairs(spark: SparkSession, tables_dir: str, model=None, settings: dict | None = None) -> DataFrame:
    """Validate raw prompt lines, sanitize, answer each accepted line once; pairs per line_id."""
    lines = spread(read_table(spark, tables_dir, "prompt_lines").select("line_id", "file_name", "batch_no", "line"))
    out = work_dir(spark, "collect_pairs") + "/pairs"
    done = C.collect_pairs(lines, _model(model), out, settings)
    return done.records.select("line_id", *PAIR_COLUMNS)


def dataset_reconciliation(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Every prompt line accounted for: lines per reject reason, succeeded and failed (zeros kept)."""
    lines = spread(read_table(spark, tables_dir, "prompt_lines").select("line_id", "line"))
    out = work_dir(spark, "reconciliation") + "/pairs"
    done = C.collect_pairs(lines, DigestModel(fail_on_zero=True) if model is None else model, out)
    names = J.REJECT_REASONS + ["succeeded", "failed"]
    every = spark.createDataFrame([(n,) for n in names], "outcome string")
    counts = done.outcomes()
    return every.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def collect_conversations(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Three chained calls per non-null prompt; one row per prompt whose chain succeeded."""
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt", "source")
    out = work_dir(spark, "collect_conversations") + "/conversations"
    done = C.collect_conversations(prompts, _model(model), out)
    return done.records.select(*CONVERSATION_COLUMNS)


def crash_safe_collection(spark: SparkSession, tables_dir: str, model=None, run: str | None = None) -> DataFrame:
    """Pairs for the prompt table, with how often the model was called for each prompt.

    Each reply is saved before its worker's next call. Give the ``run`` folder
    of a stopped collection to go on with it; its pairs are then written once.
    """
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt", "source")
    run = run or work_dir(spark, "crash_safe")
    done = C.collect_prompt_table(prompts, _model(model), run + "/pairs", run=run)
    return done.records.select("prompt_id", "prompt", "response", "calls")


def resume_pairs(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Pairs only for prompts that have none in the pair log yet."""
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt", "source")
    log = read_table(spark, tables_dir, "pair_log")
    todo = C.resume_candidates(prompts, log)
    out = work_dir(spark, "resume_pairs") + "/pairs"
    done = C.collect_prompt_table(todo, _model(model), out)
    return done.records.select("prompt_id", *PAIR_COLUMNS)


def resume_conversations(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Conversations only for prompts that have none in the conversation log yet."""
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt", "source")
    log = read_table(spark, tables_dir, "conversation_log")
    todo = C.resume_candidates(prompts, log)
    out = work_dir(spark, "resume_conversations") + "/conversations"
    done = C.collect_conversations(todo, _model(model), out)
    return done.records.select(*CONVERSATION_COLUMNS)


def retry_failures(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Decode recorded failed prompts and try each once more as a pair."""
    lines = read_table(spark, tables_dir, "failure_lines").select("run_id", "file_name", "line")
    decoded = lines.withColumn("prompt", J.string_literal("line"))
    judged = P.sanitize_prompts(decoded, "prompt").withColumn(
        "reject_reason", F.when(F.col("prompt").isNull(), "undecodable").otherwise(F.col("reject_reason"))
    )
    out = work_dir(spark, "retry_failures") + "/pairs"
    done = C.answer_prompts(judged, _model(model), out)
    return done.records.select("run_id", "file_name", "prompt", "response", "prompt_len", "response_len")


def collect_pairs_for_shards(
    spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 1, shard_size: int = 200, model=None
) -> DataFrame:
    """Pairs for accepted prompts whose 200-prompt shard lies in ``[lo, hi]``; no call outside it."""
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt", "source")
    accepted = P.reject_blank(prompts)
    sharded = assign_shards(accepted, "prompt_id", shard_size)
    chosen = sharded.where(F.col("shard_id").between(lo, hi))
    judged = chosen.withColumn("prompt", T.sanitize("prompt")).withColumn("reject_reason", F.lit(None).cast("string"))
    out = work_dir(spark, "shards") + "/pairs"
    done = C.answer_prompts(judged, _model(model), out)
    return done.records.select("prompt_id", "shard_id", "prompt", "response", "prompt_len", "response_len")


def shard_report(spark: SparkSession, tables_dir: str, shard_size: int = 200, model=None) -> DataFrame:
    """Per shard of a pair collection run: prompts, succeeded, failed, and its prompt_id range.

    Accepted (non-blank) prompts are cut into consecutive shards by prompt_id,
    sanitized and answered once each (by default with the stub that fails
    on digests starting with 0); the stored results are then counted per
    shard, so the shards worth rerunning can be chosen for
    :func:`collect_pairs_for_shards`.
    """
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt", "source")
    sharded = assign_shards(P.reject_blank(prompts), "prompt_id", shard_size)
    judged = compute_once(sharded, {"prompt": T.sanitize("prompt")}).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    out = work_dir(spark, "shard_report") + "/pairs"
    done = C.answer_prompts(judged, DigestModel(fail_on_zero=True) if model is None else model, out)
    return done.results.groupBy("shard_id").agg(
        F.count("*").alias("prompts"),
        F.count_if(F.col("error").isNull()).alias("succeeded"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.min("prompt_id").alias("first_prompt_id"),
        F.max("prompt_id").alias("last_prompt_id"),
    )


def documents_to_pairs(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Documents as prompts: reject blanks, sanitize, keep the lowest doc_id per text, answer."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("prompt"), "source"))
    prompts = P.dedup_prompts(compute_once(P.reject_blank(docs), {"prompt": T.sanitize("prompt")}), "prompt", "doc_id")
    judged = prompts.withColumn("reject_reason", F.lit(None).cast("string"))
    out = work_dir(spark, "documents_to_pairs") + "/pairs"
    done = C.answer_prompts(judged, _model(model), out)
    return done.records.select("doc_id", "prompt", "response", "source", "prompt_len", "response_len")


def build_dataset(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """The whole workflow from tagged transcripts to answered, deduplicated pair records.

    Transcripts lacking text or source are quarantined; the prompt table is
    written between stages; prompts are cleaned of HTML and Markdown,
    stripped, blank ones rejected, sanitized, deduplicated (lowest
    transcript_id) and answered once each.
    """
    run = work_dir(spark, "build_dataset")
    transcripts = spread(read_table(spark, tables_dir, "transcripts"))
    done = C.build_dataset(transcripts, _model(model), run + "/pairs", run)
    return done.records.select("transcript_id", "prompt", "response", "source", "prompt_len", "response_len")


def generate_response(spark: SparkSession, tables_dir: str, model=None, settings: dict | None = None) -> DataFrame:
    """One stored call per non-null prompt row; response unchanged, with the settings used."""
    settings = dict(C.PAIR_SETTINGS if settings is None else settings)
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt").where(F.col("prompt").isNotNull())
    stored = G.generate_response(prompts, _model(model), settings, path=work_dir(spark, "generate_response") + "/results")
    return stored.select(
        "prompt_id", "response", F.lit(settings.get("max_tokens", -1)).cast("bigint").alias("max_tokens")
    )


def generate_follow_up(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """The follow-up question the model asks after each logged first exchange."""
    log = read_table(spark, tables_dir, "conversation_log").select("run_id", "prompt_id", "prompt", "response")
    stored = G.generate_follow_up(log, _model(model), path=work_dir(spark, "follow_up") + "/results")
    return stored.select("run_id", "prompt_id", "follow_up")


def generate_second_answer(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """The model's answer to each logged follow-up question, in the first exchange's context."""
    log = read_table(spark, tables_dir, "conversation_log").select(
        "run_id", "prompt_id", "prompt", "response", "follow_up"
    )
    stored = G.generate_second_answer(log, _model(model), path=work_dir(spark, "second_answer") + "/results")
    return stored.select("run_id", "prompt_id", "follow_up_response")


def split_failures(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """One stored call per non-null prompt; status ok or failed, failures also sent to the sink."""
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt").where(F.col("prompt").isNotNull())
    run = work_dir(spark, "split_failures")
    stored = G.generate_response(prompts, DigestModel(fail_on_zero=True) if model is None else model, path=run + "/results")
    ok, failed = G.split_failures(stored)
    jsonl.append_failures(failed, jsonl.fails_path(run + "/pairs"))
    return stored.select(
        "prompt_id",
        F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"),
        F.when(F.col("error").isNull(), F.col("response")).alias("response"),
    )


def append_failures(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Failed prompts appended as JSON string lines beside the output, then read back."""
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "prompt").where(F.col("prompt").isNotNull())
    run = work_dir(spark, "append_failures")
    stored = G.generate_response(prompts, DigestModel(fail_on_zero=True) if model is None else model, path=run + "/results")
    _, failed = G.split_failures(stored)
    # The sink holds bare prompts; carry the id in a sibling table to read them back by row.
    sink = jsonl.fails_path(run + "/pairs")
    jsonl.append_failures(failed, sink)
    back = jsonl.read_failures(spark, sink)
    ids = failed.select("prompt_id", J.to_string_literal("prompt").alias("line"))
    return ids.join(back.select("line", "prompt").distinct(), "line").select("prompt_id", "prompt")
