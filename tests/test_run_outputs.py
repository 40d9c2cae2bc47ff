"""What jobs write beside their results: run reports, quarantines, counts and reconciliations."""

import glob
import os

from pyspark.sql import functions as F

from pairsmith.models import DigestModel
from pairsmith.plans import collect as C
from pairsmith.plans import prompt_jobs
from pairsmith.session import shared_root, work_dir


def latest_run(spark, name):
    runs = sorted(glob.glob(f"{shared_root(spark)}/pairsmith/{name}-*"), key=os.path.getmtime)
    return runs[-1]


def test_collection_runs_write_a_report(spark):
    # made-up prompt lines for the test
    rows = [(1, '{"00": "a"}'), (2, '{"00": ""}'), (3, "oops"), (4, '{"00": "b"}'), (5, '{"00": "a"}')]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    out = work_dir(spark, "test_report") + "/pairs"
    done = C.collect_pairs(lines, DigestModel(), out)
    report = spark.read.parquet(out + "_report").first()
    assert (report.read, report.rejected, report.succeeded, report.failed) == (5, 2, 3, 0)
    assert sorted(r.reject_reason for r in spark.read.parquet(out + "_rejects").collect()) == ["blank", "malformed"]
    assert done.records.count() == 3

    prompts = spark.createDataFrame([(1, "a", "s"), (2, None, "s")], "prompt_id bigint, prompt string, source string")
    conv = work_dir(spark, "test_report") + "/conversations"
    C.collect_conversations(prompts, DigestModel(), conv)
    report = spark.read.parquet(conv + "_report").first()
    assert (report.read, report.rejected, report.succeeded, report.failed) == (2, 1, 1, 0)


def test_build_dataset_accounts_for_every_transcript(spark, sf001):
    transcripts = spark.read.parquet(os.path.join(sf001, "transcripts.parquet"))
    work = work_dir(spark, "test_build")
    C.build_dataset(transcripts, DigestModel(fail_on_zero=True), work + "/pairs", work)
    r = spark.read.parquet(work + "/reconciliation").first()
    assert r.balanced and r.input == transcripts.count()
    assert r.input == r.pairs + r.failed + r.rejected + r.duplicates_removed
    assert r.failed > 0 and r.duplicates_removed > 0
    reasons = spark.read.parquet(work + "/prompt_rejects").select("reject_reason").distinct().collect()
    assert [x.reject_reason for x in reasons] in ([], ["blank"])
    statuses = {x.status for x in spark.read.parquet(work + "/transcript_rejects").select("status").distinct().collect()}
    assert statuses <= {"missing_text", "missing_source"}


def test_table_jobs_write_their_counts(spark, odd):
    prompts = spark.read.parquet(os.path.join(odd, "prompts.parquet"))

    cleaned = prompt_jobs.clean_prompts(spark, odd)
    removed = spark.read.parquet(latest_run(spark, "clean_prompts") + "/duplicates_removed").first()[0]
    assert removed == prompts.where(F.col("prompt").isNotNull()).count() - cleaned.count()

    prompt_jobs.project_transcript(spark, odd)
    counts = {r.reason: r.rows for r in spark.read.parquet(latest_run(spark, "project_transcript") + "/reject_counts").collect()}
    transcripts = spark.read.parquet(os.path.join(odd, "transcripts.parquet"))
    assert counts.get("missing_text", 0) == transcripts.where(F.col("text").isNull()).count()
    lacking_source = transcripts.where(F.col("text").isNotNull() & F.col("metadata.source").isNull()).count()
    assert counts.get("missing_source", 0) == lacking_source

    accepted = prompt_jobs.sanitize_prompts(spark, odd)
    stored = spark.read.parquet(latest_run(spark, "sanitize_prompts") + "/prompts")
    rejected = stored.where(F.col("decision") == "rejected")
    assert rejected.count() + accepted.count() == prompts.count()
    assert {r.reject_reason for r in rejected.select("reject_reason").distinct().collect()} <= {"not_string", "blank"}
