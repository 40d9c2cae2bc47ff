"""Incremental jobs: restarts resume after committed batches and repeat no output."""

from pyspark.sql import functions as F

from pairsmith.plans import collect as C
from pairsmith.models import DigestModel
from pairsmith.session import work_dir
from pairsmith.streaming import incremental as S
from tests.test_generate import CountingModel, calls


def drop_rows(spark, drop, start, n):
    # made-up prompt lines for the test; every third line repeats an earlier prompt
    rows = []
    for i in range(start, start + n):
        text = f"prompt {i % 7}" if i % 3 == 0 else f"prompt {i}"
        line = '{"00": "%s", "source": "s"}' % text if i % 11 else "not json"
        rows.append((i, f"drop-{drop}/f.jsonl", i, line, drop, None))
    return spark.createDataFrame(rows, S.PROMPT_LINE_SCHEMA)


def stage(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_pair_stream_restart_equals_batch(spark, tmp_path):
    run = work_dir(spark, "test_stream")
    src, out, cp = run + "/src", run + "/pairs", run + "/cp"
    log = str(tmp_path / "calls.txt")
    model = CountingModel(log)
    drops = [drop_rows(spark, d, d * 40, 40) for d in range(4)]
    for d in drops[:2]:
        stage(d, src)
    S.collect_pairs_stream(spark, src, out, cp, model=model)
    first_calls = calls(log)
    S.collect_pairs_stream(spark, src, out, cp, model=model)
    assert calls(log) == first_calls  # nothing new: no call, no batch
    for d in drops[2:]:
        stage(d, src)
    S.collect_pairs_stream(spark, src, out, cp, model=model)
    streamed = S.read_batches(spark, out)
    everything = drops[0].unionByName(drops[1]).unionByName(drops[2]).unionByName(drops[3])
    batch = C.collect_pairs(everything, DigestModel(), work_dir(spark, "test_batch") + "/pairs").records
    cols = ["line_id", "prompt", "response", "max_tokens", "source", "prompt_len", "response_len"]
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0
    assert streamed.count() == streamed.select("line_id").distinct().count()
    assert calls(log) == batch.count()


def test_dedup_stream_keeps_first_copy_across_restarts(spark):
    run = work_dir(spark, "test_dedup_stream")
    src, out, cp = run + "/src", run + "/prompts", run + "/cp"
    drops = [drop_rows(spark, d, d * 30, 30) for d in range(4)]
    for i, d in enumerate(drops):
        stage(d, src)
        if i % 2 == 1:
            S.dedup_prompt_stream(spark, src, out, cp, files_per_batch=1)
    got = S.read_batches(spark, out, schema=S.SEEN_SCHEMA)
    everything = drops[0].unionByName(drops[1]).unionByName(drops[2]).unionByName(drops[3])
    accepted = everything.where(~F.col("line").startswith("not"))
    want = accepted.withColumn("prompt", F.get_json_object("line", "$.00")).groupBy("prompt").agg(
        F.min(F.struct("batch_no", "line_id")).alias("m")
    ).select(F.col("m.line_id").alias("line_id"), F.col("m.batch_no").alias("batch_no"), "prompt")
    assert sorted(got.select("line_id", "batch_no", "prompt").collect()) == sorted(want.collect())
    rejected = spark.read.parquet(out + "_rejects")
    assert sorted(r.line_id for r in rejected.collect()) == sorted(
        r.line_id for r in everything.where(F.col("line").startswith("not")).collect()
    )
    assert set(r.reject_reason for r in rejected.collect()) == {"malformed"}


def test_dedup_stream_looks_its_prompts_up_without_python(spark, capsys):
    run = work_dir(spark, "test_dedup_plan")
    stage(drop_rows(spark, 0, 0, 30), run + "/src")
    _, emitting = S.dedup_prompt_stream(spark, run + "/src", run + "/prompts", run + "/cp")
    capsys.readouterr()
    emitting.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan


def test_transcript_stream_keeps_redelivered_copies(spark):
    run = work_dir(spark, "test_transcript_stream")
    src, out, cp = run + "/src", run + "/prompts", run + "/cp"
    rows = [(1, "<human>: a\n<bot>: b", ("s",), "f", 1, None), (1, "<human>: a\n<bot>: b", ("s",), "f", 1, None),
            (2, None, ("s",), "f", 2, None), (3, "x", None, "f", 3, None)]
    stage(spark.createDataFrame(rows[:2], S.TRANSCRIPT_SCHEMA), src)
    S.convert_transcripts_stream(spark, src, out, cp)
    stage(spark.createDataFrame(rows[2:], S.TRANSCRIPT_SCHEMA), src)
    S.convert_transcripts_stream(spark, src, out, cp)
    got = sorted(tuple(r) for r in S.read_batches(spark, out).select("transcript_id", "prompt", "source").collect())
    assert got == [(1, "a", "s"), (1, "a", "s")]
    assert spark.read.parquet(out + "_rejects").count() == 2
