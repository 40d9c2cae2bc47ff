"""Collection jobs: prompts in, pair or conversation records out.

Each job judges its input rows, calls the model once per accepted row and
writes one *results* table (Parquet, one row per input row, with
``reject_reason`` and ``error`` columns). Every output is derived from that
stored table, so no row is sent to the model twice however many outputs are
written: the appended records, the failure sink (``<output>_fails.jsonl``),
the quarantine of rejected rows (``<output>_rejects``) and the run report
(``<output>_report``: read, rejected, succeeded and failed, one row per run).

Row totals always reconcile: input rows = succeeded + failed + rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions import text as T
from pairsmith.operators import generate as G
from pairsmith.operators import prepare as P
from pairsmith.operators.compute import compute_once
from pairsmith.plans.prompt_jobs import convert
from pairsmith.session import materialize
from pairsmith.sources import jsonl

PAIR_SETTINGS = {"max_tokens": -1}


@dataclass
class Collected:
    """What one collection run wrote; every frame reads the stored results."""

    results: DataFrame  # one row per input row: reject_reason, error, outputs
    records: DataFrame  # succeeded rows
    failed: DataFrame  # rows whose call raised
    rejected: DataFrame  # rows that were never sent
    output: str

    def report(self) -> DataFrame:
        """One row: read, rejected, succeeded and failed counts."""
        r = F.col("reject_reason").isNotNull()
        e = F.col("error").isNotNull()
        return self.results.agg(
            F.count("*").alias("read"),
            F.count_if(r).alias("rejected"),
            F.count_if(~r & ~e).alias("succeeded"),
            F.count_if(~r & e).alias("failed"),
        )

    def outcomes(self) -> DataFrame:
        """Lines per outcome: each reject reason, 'succeeded' or 'failed'."""
        outcome = (
            F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
            .when(F.col("error").isNotNull(), "failed")
            .otherwise("succeeded")
        )
        return self.results.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("lines"))


def _run(
    judged: DataFrame,
    model,
    output: str,
    steps,
    settings: dict | None,
    partitions: int | None,
    concurrency: int,
    write_records,
    run: str | None = None,
) -> Collected:
    """Call the model for rows without a reject reason, store once, write every sink.

    With ``write_records=None`` only the results table is written and the
    caller writes the sinks (the streaming jobs do, per micro-batch).
    """
    results = G.store_answers(
        judged, model, steps, output.rstrip("/") + "_results", settings, run, partitions=partitions,
        concurrency=concurrency, skip_col="reject_reason",
    )
    sent = results.where(F.col("reject_reason").isNull())
    records = sent.where(F.col("error").isNull()).drop("reject_reason", "error")
    failed = sent.where(F.col("error").isNotNull()).drop("reject_reason")
    rejected = results.where(F.col("reject_reason").isNotNull()).drop(*[n for n, _ in steps], "error", "calls")
    done = Collected(results, records, failed, rejected, output)
    if write_records is not None:
        write_records(records, output)
        jsonl.append_failures(failed, jsonl.fails_path(output))
        rejected.write.mode("append").parquet(output.rstrip("/") + "_rejects")
        done.report().write.mode("append").parquet(output.rstrip("/") + "_report")
    return done


def answer_prompts(
    judged: DataFrame,
    model,
    output: str,
    settings: dict | None = None,
    source: str | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
    sinks: bool = True,
    run: str | None = None,
) -> Collected:
    """Pair collection over rows that already carry ``prompt``, ``source`` and ``reject_reason``.

    Accepted rows get ``response = model(prompt)``; succeeded rows are appended
    to ``output`` as pair records and keep every input column plus
    ``response``, ``model_settings``, ``max_tokens`` and code-point lengths.
    A run that was stopped goes on with its saved replies when it is started
    again with the same ``run`` folder (see :func:`pairsmith.operators.generate.store_answers`).
    """
    settings = dict(PAIR_SETTINGS if settings is None else settings)
    stamped = P.stamp_provenance(judged, source=source, settings=settings)

    def write(records: DataFrame, out: str) -> None:
        jsonl.append_pairs(P.pair_record(records), out)

    steps = [("response", [G.col("prompt")])]
    done = _run(stamped, model, output, steps, settings, partitions, concurrency, write if sinks else None, run)
    done.records = done.records.withColumns(
        {
            "max_tokens": F.lit(settings.get("max_tokens", -1)).cast("bigint"),
            "prompt_len": T.text_length("prompt"),
            "response_len": T.text_length("response"),
        }
    )
    return done


def collect_pairs(
    lines: DataFrame,
    model,
    output: str,
    settings: dict | None = None,
    source: str | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
    line_col: str = "line",
) -> Collected:
    """Raw prompt lines to pair records.

    Lines are judged by :func:`pairsmith.operators.prepare.validate_prompt_lines`;
    accepted prompts are sanitized (controls out, first 4096 code points) and
    answered once each. Repeated lines and equal prompts each get their own call.
    """
    judged = P.validate_prompt_lines(lines, line_col).drop("record")
    judged = judged.withColumn("prompt", T.sanitize("prompt")).withColumn(
        line_col, F.when(F.col("reject_reason").isNotNull(), F.col(line_col))
    )
    return answer_prompts(judged, model, output, settings, source, partitions, concurrency)


def collect_prompt_files(spark: SparkSession, path: str, model, output: str, settings: dict | None = None, **kw) -> Collected:
    """:func:`collect_pairs` over all prompt JSON Lines files in and below the folder ``path``.

    :func:`pairsmith.streaming.incremental.collect_prompt_files_stream` does
    the same as files arrive.
    """
    return collect_pairs(jsonl.read_lines(spark, path), model, output, settings, **kw)


def collect_prompt_table(
    prompts: DataFrame,
    model,
    output: str,
    settings: dict | None = None,
    source: str | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
    max_chars: int = T.MAX_PROMPT_CHARS,
    run: str | None = None,
) -> Collected:
    """Typed prompt rows to pair records: null is not_string, blank is rejected, the rest sanitized."""
    judged = P.sanitize_prompts(prompts, "prompt", max_chars)
    return answer_prompts(judged, model, output, settings, source, partitions, concurrency, run=run)


def collect_conversations(
    prompts: DataFrame,
    model,
    output: str,
    source: str | None = None,
    instruction: str = T.FOLLOW_UP_INSTRUCTION,
    separator: str = "",
    partitions: int | None = None,
    concurrency: int = 1,
    sinks: bool = True,
    run: str | None = None,
) -> Collected:
    """Grow each prompt into two exchanges with three chained calls, all or nothing.

    Null prompts are rejected (``missing_prompt``); others are used as they
    are, not trimmed or sanitized. A failing call stops the chain, and the
    prompt goes to the failure sink instead of the conversation records.
    """
    judged = prompts.withColumn("reject_reason", F.when(F.col("prompt").isNull(), "missing_prompt"))
    if source is not None:
        judged = judged.withColumn("source", F.lit(source))
    steps = G.conversation_steps(instruction, separator)
    write = jsonl.append_conversations if sinks else None
    return _run(judged, model, output, steps, None, partitions, concurrency, write, run)


def extend_pairs(
    pairs: DataFrame,
    model,
    output: str,
    instruction: str = T.FOLLOW_UP_INSTRUCTION,
    separator: str = "",
    partitions: int | None = None,
    concurrency: int = 1,
) -> Collected:
    """Grow answered prompts into two exchanges; the first answer is reused, not asked for again.

    Rows equal in ``prompt``, ``response`` and ``source`` are grown once. A
    failing call stops the pair's chain and its prompt goes to the failure sink.
    """
    distinct = pairs.select("prompt", "response", "source").distinct()
    judged = distinct.withColumn("reject_reason", F.lit(None).cast("string"))
    steps = G.conversation_steps(instruction, separator)[1:]
    return _run(judged, model, output, steps, None, partitions, concurrency, jsonl.append_conversations)


def reanswer_transcripts(
    transcripts: DataFrame,
    model,
    output: str,
    settings: dict | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
    run: str | None = None,
) -> Collected:
    """Have the model answer every question of the tagged transcripts, in its conversation.

    The old answers are ignored: each question is sent after the earlier ones
    and their new answers. Rows equal in ``transcript_id`` count once.
    Transcripts lacking text or source are rejected with their status. If a
    call fails, the conversation ends there, its first question goes to the
    failure sink, and it gives no record. Records hold ``questions`` and
    ``responses``, arrays of equal length, both empty if nothing was asked.
    """
    labelled = P.transcript_status(transcripts.dropDuplicates(["transcript_id"]))
    usable = F.col("status") == "ok"
    asked = compute_once(
        labelled.select("transcript_id", "text", "source", F.when(~usable, F.col("status")).alias("reject_reason")),
        {"questions": P.transcript_questions("text")},
    )
    judged = asked.withColumns(
        {"prompt": F.get("questions", F.lit(0)), "text": F.when(F.col("reject_reason").isNotNull(), F.col("text"))}
    )
    steps = [("responses", [G.turns("questions")])]
    return _run(judged, model, output, steps, settings, partitions, concurrency, jsonl.append_dialogues, run)


def build_dataset(
    transcripts: DataFrame,
    model,
    output: str,
    work: str,
    settings: dict | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
) -> Collected:
    """The whole workflow: tagged transcripts to cleaned, deduplicated, answered pair records.

    Transcripts lacking text or source go to ``<work>/transcript_rejects``; the
    prompt records are stored once (``<work>/judged_transcripts``, and as JSON lines
    in ``<work>/prompts``); then HTML and Markdown are removed and white space
    stripped, and prompts left empty go to ``<work>/prompt_rejects`` with
    reason ``blank``. The rest are sanitized and deduplicated (lowest
    ``transcript_id``, since sanitizing can create new duplicates), and each
    unique prompt is answered once. ``<work>/reconciliation`` accounts for
    every transcript: input = pairs + failed + rejected + duplicates removed.
    """
    prompts = convert(transcripts, work + "/prompts", work + "/transcript_rejects", work + "/judged_transcripts")
    cleaned = compute_once(prompts, {"prompt": P.clean_text("prompt")})
    judged = cleaned.withColumn("reject_reason", F.when(T.is_blank("prompt"), "blank"))
    judged = materialize(judged, work + "/cleaned_prompts")
    kept, blank = P.split_rejects(judged)
    blank.write.mode("overwrite").parquet(work + "/prompt_rejects")
    sanitized = materialize(compute_once(kept, {"prompt": T.sanitize("prompt")}), work + "/sanitized_prompts")
    unique = P.dedup_prompts(sanitized, "prompt", "transcript_id")
    done = answer_prompts(
        unique.withColumn("reject_reason", F.lit(None).cast("string")), model, output, settings, None, partitions,
        concurrency,
    )
    copies = sanitized.groupBy("prompt").agg((F.count("*") - 1).alias("n")).agg(F.sum("n")).first()[0] or 0
    _reconcile(transcripts, done, work, copies)
    return done


def _reconcile(transcripts: DataFrame, done: Collected, work: str, copies: int) -> None:
    """One row accounting for every transcript of a :func:`build_dataset` run.

    The input is counted from the transcripts themselves and every other
    count from a stored table; ``copies`` counts the prompts that repeat an earlier one. So ``balanced`` (input = pairs + failed +
    rejected + duplicates removed) checks that no row went missing.
    """
    spark = done.results.sparkSession
    names = ["input", "rejected_transcripts", "rejected_prompts", "pairs", "failed"]
    counts = (
        transcripts.select(F.lit("input").alias("k"))
        .unionByName(spark.read.parquet(work + "/transcript_rejects").select(F.lit("rejected_transcripts").alias("k")))
        .unionByName(spark.read.parquet(work + "/prompt_rejects").select(F.lit("rejected_prompts").alias("k")))
        .unionByName(done.results.select(F.when(F.col("error").isNull(), "pairs").otherwise("failed").alias("k")))
        .groupBy()
        .pivot("k", names)
        .count()
        .na.fill(0)
    )
    c = {n: F.col(n).cast("bigint") for n in names}
    rejected = c["rejected_transcripts"] + c["rejected_prompts"]
    duplicates = F.lit(copies).cast("bigint")
    counts.select(
        c["input"].alias("input"),
        c["pairs"].alias("pairs"),
        c["failed"].alias("failed"),
        rejected.alias("rejected"),
        duplicates.alias("duplicates_removed"),
        (c["input"] == c["pairs"] + c["failed"] + rejected + duplicates).alias("balanced"),
    ).write.mode("overwrite").parquet(work + "/reconciliation")


def resume_candidates(prompts: DataFrame, done: DataFrame, id_col: str = "prompt_id") -> DataFrame:
    """Prompt rows whose id appears in no row of ``done`` (null ids there match nothing).

    ``done``'s ids are made distinct first, so reruns that repeated rows do
    not inflate the anti-join's build side.
    """
    seen = done.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return prompts.join(seen, id_col, "left_anti")
