"""Incremental jobs with Structured Streaming: later runs add to the same outputs.

Inputs arrive as files (Parquet, JSON Lines or any file format Spark reads)
in a source folder. Each job is a file ``readStream`` whose micro-batches are
handled by ``foreachBatch``: every batch writes its rows into folders named
``batch=<id>`` under each output, in overwrite mode. Spark logs a batch's
input before running it and re-runs the same input under the same id after a
failure, so a replayed batch replaces exactly what its first attempt wrote,
and a committed batch is never read again. Outputs are therefore exactly
once. Model replies are saved one by one, so a batch that had not committed
when the job stopped goes on with them.

``trigger(availableNow=True)`` processes what is in the folder and stops, for
scheduled runs; pass ``available_now=False`` to keep the query running.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pairsmith.functions import json as J
from pairsmith.functions import text as T
from pairsmith.models import DigestModel
from pairsmith.operators import prepare as P
from pairsmith.plans import collect as C
from pairsmith.plans.prompt_jobs import convert
from pairsmith.sources import jsonl

PROMPT_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("batch_no", LongType()),
        StructField("arrived_at", TimestampType()),
    ]
)

PROMPT_SCHEMA = StructType(
    [
        StructField("prompt_id", LongType()),
        StructField("prompt", StringType()),
        StructField("source", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

TRANSCRIPT_SCHEMA = StructType(
    [
        StructField("transcript_id", LongType()),
        StructField("text", StringType()),
        StructField("metadata", StructType([StructField("source", StringType())])),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _stream(spark: SparkSession, source: str, schema: StructType, fmt: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch).load(source)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_batches(
    spark: SparkSession, root: str, fmt: str = "parquet", schema: StructType | None = None, keep_batch: bool = False
) -> DataFrame:
    """Everything the batches wrote under ``root``; empty (given ``schema``) before the first batch."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.format(fmt).load(root)
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema)
    return df if keep_batch else df.drop("batch")


# ------------------------------------------------------------- the jobs

def collect_pairs_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    model=None,
    settings: dict | None = None,
    files_per_batch: int = 1,
    source_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Pair collection over prompt line files as they arrive (see :func:`pairsmith.plans.collect.collect_pairs`).

    Per batch, pairs go to ``<output>/batch=<id>``, failed prompts to
    ``<output>_fails.jsonl/batch=<id>`` and rejects with their reason to
    ``<output>_rejects/batch=<id>``.
    """
    model = DigestModel() if model is None else model

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = P.validate_prompt_lines(batch.select("line_id", "file_name", "batch_no", "line")).drop("record")
        judged = judged.withColumn("prompt", T.sanitize("prompt"))
        _answer_batch(judged, model, settings, output, batch_id)

    return _run(_stream(spark, source, PROMPT_LINE_SCHEMA, source_format, files_per_batch), handle, checkpoint, available_now)


def collect_prompt_files_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    model=None,
    settings: dict | None = None,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Pair collection over plain prompt JSON Lines files as they arrive in or below ``source``.

    Per batch, pair records go to ``<output>/batch=<id>`` as JSON lines with
    all model settings; failures and rejects as in :func:`collect_pairs_stream`.
    """
    model = DigestModel() if model is None else model

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = P.validate_prompt_lines(batch).drop("record").withColumn("prompt", T.sanitize("prompt"))
        _answer_batch(judged, model, settings, output, batch_id, as_json=True)

    return _run(jsonl.stream_lines(spark, source, files_per_batch), handle, checkpoint, available_now)


def _answer_batch(judged: DataFrame, model, settings, output: str, batch_id: int, as_json: bool = False) -> None:
    """Answer one batch and write its pairs, failures and rejects in overwrite mode."""
    work = batch_path(output.rstrip("/") + "_work", batch_id)
    done = C.answer_prompts(judged, model, work, settings, sinks=False, run=work + "_run")
    if as_json:
        jsonl.append_pairs(done.records, batch_path(output, batch_id), mode="overwrite")
    else:
        done.records.drop("model_settings", "calls").write.mode("overwrite").parquet(batch_path(output, batch_id))
    _write_failures(done.failed, output, batch_id)
    done.rejected.write.mode("overwrite").parquet(batch_path(output.rstrip("/") + "_rejects", batch_id))


def _write_failures(failed: DataFrame, output: str, batch_id: int) -> None:
    """Failed prompts as JSON string lines, one folder per batch beside the output."""
    lines = failed.select(J.to_string_literal("prompt").alias("value"))
    lines.write.mode("overwrite").text(batch_path(jsonl.fails_path(output), batch_id))


def collect_conversations_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    model=None,
    files_per_batch: int = 1,
    source_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Conversation collection over prompt files as they arrive; failures to ``<output>_fails.jsonl``."""
    model = DigestModel() if model is None else model

    def handle(batch: DataFrame, batch_id: int) -> None:
        work = batch_path(output.rstrip("/") + "_work", batch_id)
        prompts = batch.select("prompt_id", "prompt", "source")
        done = C.collect_conversations(prompts, model, work, sinks=False, run=work + "_run")
        done.records.drop("calls").write.mode("overwrite").parquet(batch_path(output, batch_id))
        _write_failures(done.failed, output, batch_id)

    return _run(_stream(spark, source, PROMPT_SCHEMA, source_format, files_per_batch), handle, checkpoint, available_now)


def convert_transcripts_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    source_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Transcripts to prompt records as transcript files arrive; rejects to ``<output>_rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        prompts_json = batch_path(output.rstrip("/") + "_records", batch_id)
        rejects = batch_path(output.rstrip("/") + "_rejects", batch_id)
        prompts = convert(batch, prompts_json, rejects)
        prompts.write.mode("overwrite").parquet(batch_path(output, batch_id))

    return _run(
        _stream(spark, source, TRANSCRIPT_SCHEMA, source_format, files_per_batch), handle, checkpoint, available_now
    )


DEDUP_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("batch_no", LongType()), StructField("prompt", StringType())]
)
SEEN_SCHEMA = StructType(DEDUP_SCHEMA.fields + [StructField("batch", LongType())])

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    conf = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(conf, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(conf, ROCKSDB_STATE_STORE)


def dedup_prompt_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    source_format: str = "parquet",
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The first copy of each accepted prompt, as prompt line files arrive in drop order.

    Two checkpointed queries, run in turn. The first judges each micro-batch
    of lines, quarantines rejects to ``<output>_rejects/batch=<id>``, and
    appends one summary row per accepted prompt (its smallest ``(batch_no,
    line_id)``, a partial aggregate, so a prompt holding a third of a batch
    costs one row per task) to ``<checkpoint>/summaries``; a replayed batch
    appends the same minimum again, which changes nothing. The second streams
    those summaries into an aggregate that keeps the prompts already emitted
    in its state store, one entry per distinct prompt: a micro-batch looks up
    only its own prompts, emits the smallest copy of each new one to
    ``<output>/batch=<id>``, and a restart never emits a prompt twice. Files
    arrive in drop order, so a later summary never holds a smaller copy. A
    session that has not chosen a state store gets RocksDB, so the state need
    not fit in memory; the choice is fixed by the query's first run.
    """
    _use_rocksdb(spark)
    summaries = checkpoint.rstrip("/") + "/summaries"

    def summarize(batch: DataFrame, batch_id: int) -> None:
        judged = P.validate_prompt_lines(batch.select("line_id", "file_name", "batch_no", "line")).drop("record")
        accepted, rejected = P.split_rejects(judged)
        rejected.write.mode("overwrite").parquet(batch_path(output.rstrip("/") + "_rejects", batch_id))
        first = accepted.groupBy("prompt").agg(F.min(F.struct("batch_no", "line_id")).alias("_first"))
        first.select("prompt", "_first.batch_no", "_first.line_id").write.mode("append").parquet(summaries)

    lines = _stream(spark, source, PROMPT_LINE_SCHEMA, source_format, files_per_batch)
    judging = _run(lines, summarize, checkpoint.rstrip("/") + "/lines", available_now)

    try:  # a file stream needs its folder, which a run without input never wrote
        spark.read.schema(_SUMMARY_SCHEMA).parquet(summaries)
    except AnalysisException:
        spark.createDataFrame([], _SUMMARY_SCHEMA).write.mode("append").parquet(summaries)
    summary_rows = spark.readStream.schema(_SUMMARY_SCHEMA).parquet(summaries)
    # A micro-batch's time is in the checkpoint, so a replayed one sees the same. Only a new prompt has a single time.
    timed = summary_rows.withColumn("_time", F.current_timestamp())
    firsts = timed.groupBy("prompt").agg(
        F.min(F.struct("batch_no", "line_id")).alias("_first"), F.min("_time").alias("_since"), F.max("_time").alias("_latest")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_since") == F.col("_latest")).select("_first.line_id", "_first.batch_no", "prompt")
        new.write.mode("overwrite").parquet(batch_path(output, batch_id))

    emitting = _run(firsts, emit, checkpoint.rstrip("/") + "/firsts", available_now, mode="update")
    return judging, emitting


_SUMMARY_SCHEMA = StructType(
    [StructField("prompt", StringType()), StructField("batch_no", LongType()), StructField("line_id", LongType())]
)
