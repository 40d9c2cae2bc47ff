"""Prompt extraction and cleaning jobs, as functions of ``(spark, tables_dir)``.

These run entirely on the JVM: narrow projections and filters, plus one
shuffle where duplicates are collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from pairsmith.functions import text as T
from pairsmith.operators import prepare as P
from pairsmith.operators.compute import compute_once, spread
from pairsmith.operators.shards import assign_shards as _assign_shards
from pairsmith.session import materialize, read_table, work_dir
from pairsmith.sources import jsonl


def _prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prompts")


def _transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transcripts")


# ------------------------------------------------------------ transcripts

def convert(transcripts: DataFrame, prompt_dir: str, quarantine_dir: str, table_dir: str | None = None) -> DataFrame:
    """Transcripts to prompt records, one per usable row, redelivered copies included.

    Rows lacking text or source are written to ``quarantine_dir`` with their
    status; the prompt records replace ``prompt_dir`` as JSON lines with keys
    00 and source. Returns ``transcript_id, prompt, source``. The transcripts
    are read once: all three come from one table of judged rows, stored in
    ``table_dir`` (default: a new folder of the shared root).
    """
    columns = [c for c in ("transcript_id", "text", "metadata", "_corrupt_record") if c in transcripts.columns]
    usable = F.col("status") == "ok"
    judged = P.transcript_status(transcripts.select(columns)).drop("metadata")
    judged = judged.withColumn("prompt", F.when(usable, T.transcript_prompt("text")))
    judged = judged.withColumn("text", F.when(~usable, F.col("text")))
    judged = materialize(judged, table_dir or work_dir(transcripts.sparkSession, "judged_transcripts"))
    judged.where(~usable).drop("prompt").write.mode("overwrite").parquet(quarantine_dir)
    prompts = judged.where(usable).select("transcript_id", "prompt", "source")
    jsonl.write_prompts(prompts, prompt_dir)
    return prompts


def convert_transcript_files(
    spark: SparkSession, path: str, prompt_dir: str, quarantine_dir: str, id_col: str = "transcript_id"
) -> DataFrame:
    """The converter over transcript JSON lines at ``path``, read with a declared schema.

    ``id_col`` (a bigint key of each line) is carried through. Lines that are
    not JSON objects, or lack text or source, are quarantined with a reason.
    """
    transcripts = jsonl.read_transcripts(spark, path, [StructField(id_col, LongType())])
    return convert(transcripts.withColumnRenamed(id_col, "transcript_id"), prompt_dir, quarantine_dir).withColumnRenamed(
        "transcript_id", id_col
    )


def convert_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable transcript row's last human turn as a prompt record, keeping its source."""
    run = work_dir(spark, "convert_transcripts")
    return convert(_transcripts(spark, tables_dir), run + "/prompts", run + "/rejects")


def transcript_turn_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transcript source: how much of each transcript the converter keeps.

    Over transcripts with text, grouped by their nested source (null its own
    group): transcripts; untagged, with no human tag (passed whole);
    multi_turn, with two or more human tags (only the last is kept, earlier
    context is lost); no_bot_reply, with no bot tag after the last human tag;
    empty_prompts, converting to ''; and the mean number of human tags.
    """
    df = _transcripts(spark, tables_dir).where(F.col("text").isNotNull())
    turns = T.count_of("text", T.HUMAN_TAG)
    rows = df.select(
        F.col("metadata.source").alias("source"),
        turns.alias("turns"),
        T.after_last_human("text").contains(T.BOT_TAG).alias("has_bot"),
        (T.transcript_prompt("text") == "").alias("empty"),
    )
    return rows.groupBy("source").agg(
        F.count("*").alias("transcripts"),
        F.count_if(F.col("turns") == 0).alias("untagged"),
        F.count_if(F.col("turns") >= 2).alias("multi_turn"),
        F.count_if(~F.col("has_bot")).alias("no_bot_reply"),
        F.count_if("empty").alias("empty_prompts"),
        F.avg("turns").alias("avg_human_turns"),
    )


def read_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transcript row with its nested source and a status the converter can act on."""
    df = P.transcript_status(_transcripts(spark, tables_dir))
    return df.select("transcript_id", "text", "source", "status")


def project_transcript(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with both text and nested source, as ``transcript_id, text, source``.

    The rows left out are counted per reason (missing_text, missing_source)
    in a small table beside the job's run folder.
    """
    kept, rejected = P.project_transcript(_transcripts(spark, tables_dir).select("transcript_id", "text", "metadata"))
    run = work_dir(spark, "project_transcript")
    rejected.groupBy(F.col("status").alias("reason")).agg(F.count("*").alias("rows")).write.parquet(run + "/reject_counts")
    return kept.select("transcript_id", "text", "source")


def after_last_human(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transcripts(spark, tables_dir).select("transcript_id", T.after_last_human("text").alias("result"))


def before_first_bot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transcripts(spark, tables_dir).select("transcript_id", T.before_first_bot("text").alias("result"))


def conversations_to_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat conversation's last user question, as the transcript converter would take it.

    A conversation reads as a tagged transcript: its turns ordered by (turn,
    role, text), missing turns and roles last, user text prefixed
    ``'<human>: '``, assistant text ``'<bot>: '``, other roles bare, joined by
    LF. The prompt only depends on the turns from the last line holding a
    human tag to the first later line holding a bot tag, and the turns between
    those two can only be untagged ones. So both positions are found with
    partial aggregates, and only that span is gathered per conversation, with
    identical turns counted rather than listed: no conversation is ever
    collected whole into one task.
    """
    turns = read_table(spark, tables_dir, "conversations")
    text = F.coalesce("text", F.lit(""))
    line = (
        F.when(F.col("role") == "user", F.concat(F.lit(T.HUMAN_TAG), text))
        .when(F.col("role") == "assistant", F.concat(F.lit("<bot>: "), text))
        .otherwise(text)
    )
    key = F.struct(
        F.col("turn").isNull().alias("no_turn"), "turn", F.col("role").isNull().alias("no_role"), "role", text.alias("t")
    )
    # Identical turns have equal keys and lines; count them once per key.
    lines = turns.select("conv_id", key.alias("k"), line.alias("line")).groupBy("conv_id", "k", "line").agg(
        F.count("*").alias("copies")
    )
    last_human = lines.where(F.col("line").contains(T.HUMAN_TAG)).groupBy("conv_id").agg(F.max("k").alias("h"))
    tail = lines.join(last_human, "conv_id", "left").where(F.col("h").isNull() | (F.col("k") >= F.col("h")))
    tail = tail.withColumn(
        "seg", F.when(F.col("k") == F.col("h"), T.after_last_human("line")).otherwise(F.col("line"))
    ).withColumn("copies", F.when(F.col("k") == F.col("h"), F.lit(1)).otherwise(F.col("copies")))
    first_bot = tail.where(F.col("seg").contains(T.BOT_TAG)).groupBy("conv_id").agg(F.min("k").alias("b"))
    span = tail.join(first_bot, "conv_id", "left").where(F.col("b").isNull() | (F.col("k") <= F.col("b")))
    span = span.withColumn(
        "seg", F.when(F.col("k") == F.col("b"), T.before_first_bot("seg")).otherwise(F.col("seg"))
    ).withColumn("copies", F.when(F.col("k") == F.col("b"), F.lit(1)).otherwise(F.col("copies")))
    pieces = span.select(
        "conv_id", F.struct("k", F.array_join(F.array_repeat("seg", F.col("copies").cast("int")), "\n").alias("seg")).alias("p")
    )
    grouped = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("p")).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda x: x["seg"]), "\n")
    return grouped.select(
        "conv_id",
        T.strip_whitespace(joined).alias("prompt"),
        F.concat(F.lit("conversations/"), F.col("conv_id").cast("string")).alias("source"),
    )


# ---------------------------------------------------------------- prompts

def _per_prompt(spark: SparkSession, tables_dir: str, fn, name: str = "result") -> DataFrame:
    return _prompts(spark, tables_dir).select("prompt_id", fn(F.col("prompt")).alias(name))


def strip_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_prompt(spark, tables_dir, T.strip_whitespace)


def remove_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_prompt(spark, tables_dir, T.remove_control_chars)


def truncate_chars(spark: SparkSession, tables_dir: str, n: int = T.MAX_PROMPT_CHARS) -> DataFrame:
    return _per_prompt(spark, tables_dir, lambda c: T.truncate_chars(c, n))


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_prompt(spark, tables_dir, T.text_length, "prompt_len")


def strip_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_prompt(spark, tables_dir, T.strip_html)


def strip_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_prompt(spark, tables_dir, T.strip_markdown)


def reject_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reject_blank(_prompts(spark, tables_dir)).select("prompt_id", "prompt")


def sanitize_prompts(spark: SparkSession, tables_dir: str, max_chars: int = T.MAX_PROMPT_CHARS) -> DataFrame:
    """Accepted prompts after the pair collector's checks and cleaning; rejects kept apart with their reason."""
    judged = P.sanitize_prompts(_prompts(spark, tables_dir).select("prompt_id", "prompt", "source"), "prompt", max_chars)
    run = work_dir(spark, "sanitize_prompts")
    # One pass writes both sides: decision=accepted/ and decision=rejected/ (with reject_reason).
    decision = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    decided = judged.withColumn("decision", decision)
    decided.write.partitionBy("decision").parquet(run + "/prompts")
    accepted = spark.read.schema(decided.schema).parquet(run + "/prompts").where(F.col("decision") == "accepted")
    return accepted.select("prompt_id", "prompt", "source")


def dedup_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per exact prompt, the lowest prompt_id's."""
    df = _prompts(spark, tables_dir).select("prompt_id", "prompt", "source")
    return P.dedup_prompts(df, "prompt", "prompt_id")


def clean_prompts(
    spark: SparkSession, tables_dir: str, html: bool = True, markdown: bool = True, whitespace: bool = True
) -> DataFrame:
    """HTML and Markdown removed, white space stripped, exact duplicates collapsed to the lowest id.

    Each stage can be switched off. The result is stored in the job's run
    folder, and the number of duplicates removed is written beside it.
    """
    df = spread(_prompts(spark, tables_dir).select("prompt_id", "prompt", "source"))
    run = work_dir(spark, "clean_prompts")
    stored = materialize(P.clean_prompts(df, "prompt", "prompt_id", html, markdown, whitespace), run + "/prompts")
    # Duplicates removed: non-null input prompts minus the prompts kept, from the input and the stored result.
    sizes = df.where(F.col("prompt").isNotNull()).select(F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        stored.select(F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    sizes.agg((F.sum("i") - F.sum("o")).alias("duplicates_removed")).write.parquet(run + "/duplicates_removed")
    return stored


def pages_to_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages' text, sanitized and deduplicated, with the page URL as source."""
    pages = spread(read_table(spark, tables_dir, "pages").select("page_id", "html", F.col("url").alias("source")))
    text = compute_once(pages, {"prompt": T.strip_html("html")}).drop("html")
    kept = text.where(F.col("prompt").isNotNull() & (F.col("prompt") != ""))
    return P.dedup_prompts(compute_once(kept, {"prompt": T.sanitize("prompt")}), "prompt", "page_id")


def stamp_provenance(spark: SparkSession, tables_dir: str, source: str | None = None, max_tokens: int = -1) -> DataFrame:
    df = P.stamp_provenance(_prompts(spark, tables_dir), source, {"max_tokens": max_tokens})
    return df.select("prompt_id", "source", F.col("model_settings.max_tokens").alias("max_tokens"))


def assign_shards(spark: SparkSession, tables_dir: str, shard_size: int = 200) -> DataFrame:
    """Accepted (non-blank) prompts cut into consecutive shards by prompt_id."""
    accepted = P.reject_blank(_prompts(spark, tables_dir).select("prompt_id", "prompt"))
    return _assign_shards(accepted.select("prompt_id"), "prompt_id", shard_size)


# ------------------------------------------------------ conversation log

def _conversation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conversation_log")


def follow_up_request(spark: SparkSession, tables_dir: str, instruction: str = T.FOLLOW_UP_INSTRUCTION) -> DataFrame:
    log = _conversation_log(spark, tables_dir)
    return log.select("run_id", "prompt_id", T.follow_up_request("prompt", "response", instruction).alias("request"))


def second_turn_request(spark: SparkSession, tables_dir: str, separator: str = "") -> DataFrame:
    log = _conversation_log(spark, tables_dir)
    req = T.second_turn_request("prompt", "response", "follow_up", separator)
    return log.select("run_id", "prompt_id", req.alias("request"))


def conversation_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.conversation_record(_conversation_log(spark, tables_dir))


def pair_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.pair_record(read_table(spark, tables_dir, "pair_log"))
