"""Model calls: record values, one call per row, failures isolated per row."""

import hashlib

from pyspark.sql import functions as F

from pairsmith.functions.text import FOLLOW_UP_INSTRUCTION
from pairsmith.models import DigestModel, EchoModel
from pairsmith.operators import generate as G
from pairsmith.plans import collect as C
from pairsmith.session import work_dir
from pairsmith.sources import jsonl


def stub(text):
    return "R:" + hashlib.md5(text.encode()).hexdigest()


class CountingModel:
    """Digest answers that also append one line per call to a file, to count calls across processes."""

    def __init__(self, log_path, fail_on_zero=False):
        self.log_path = log_path
        self.inner = DigestModel(fail_on_zero)

    def __call__(self, settings):
        answer = self.inner(settings)
        path = self.log_path

        def counted(text):
            with open(path, "a", encoding="utf-8") as f:
                f.write("call\n")
            return answer(text)

        return counted


def calls(path):
    try:
        with open(path, encoding="utf-8") as f:
            return sum(1 for _ in f)
    except FileNotFoundError:
        return 0


def prompts_df(spark, values, source="s"):
    return spark.createDataFrame([(i, v, source) for i, v in enumerate(values)], "prompt_id bigint, prompt string, source string")


def test_pair_and_conversation_records_for_hi(spark):
    out = work_dir(spark, "test_records")
    pairs = C.collect_prompt_table(prompts_df(spark, ["Hi"]), DigestModel(), out + "/pairs")
    row = pairs.records.first()
    assert (row.prompt, row.response, row.max_tokens, row.source, row.prompt_len, row.response_len) == (
        "Hi", "R:c1a5298f939e87e8f962a5edfc206918", -1, "s", 2, 34)
    written = jsonl.read_pairs(spark, out + "/pairs").first()
    assert written.model_settings.max_tokens == -1 and written.response == row.response
    conv = C.collect_conversations(prompts_df(spark, ["Hi"]), DigestModel(), out + "/conversations").records.first()
    assert (conv.response, conv.follow_up, conv.follow_up_response) == (
        "R:c1a5298f939e87e8f962a5edfc206918", "R:c7fa72a8da364dcb5d965d731390405b", "R:0db1111d6e04932456578fa65ab24b54")
    raw = spark.read.text(out + "/conversations").first()[0]
    assert raw.startswith('{"00":"Hi","01":') and raw.endswith('"source":"s"}')


def test_one_call_per_pair_even_when_used_twice(spark, tmp_path):
    log = str(tmp_path / "calls.txt")
    values = [f"prompt {i}" for i in range(100)] + ["", " ", "\u0000", None]
    done = C.collect_prompt_table(prompts_df(spark, values), CountingModel(log), work_dir(spark, "count") + "/pairs")
    n_ok = done.records.count()
    n_ok_again = done.records.where(F.col("response").isNotNull()).count()
    assert calls(log) == 101 and n_ok == n_ok_again == 101
    report = done.report().first()
    assert (report.read, report.rejected, report.succeeded, report.failed) == (104, 3, 101, 0)


def test_three_calls_per_conversation_and_stop_at_first_failure(spark, tmp_path):
    log = str(tmp_path / "calls.txt")
    values = [f"q{i}" for i in range(200)]
    done = C.collect_conversations(prompts_df(spark, values), CountingModel(log, fail_on_zero=True),
                                   work_dir(spark, "conv") + "/c")
    rows = {r.prompt: r for r in done.results.collect()}
    expected_calls = 0
    ok = 0
    for p in values:
        r1 = stub(p)
        expected_calls += 1
        if r1[2] == "0":
            assert rows[p].error and rows[p].response is None
            continue
        f = stub(FOLLOW_UP_INSTRUCTION + p + r1)
        expected_calls += 1
        if f[2] == "0":
            assert rows[p].error and rows[p].follow_up is None
            continue
        s = stub(p + r1 + f)
        expected_calls += 1
        if s[2] == "0":
            assert rows[p].error and rows[p].follow_up_response is None
            continue
        ok += 1
        assert (rows[p].response, rows[p].follow_up, rows[p].follow_up_response) == (r1, f, s)
    assert calls(log) == expected_calls
    assert done.records.count() == ok
    failed = jsonl.read_failures(spark, jsonl.fails_path(done.output)).select("prompt").collect()
    assert sorted(r.prompt for r in failed) == sorted(p for p in values if rows[p].error)


def test_failures_are_per_row(spark):
    values = [f"x{i}" for i in range(300)]
    res = G.generate_response(prompts_df(spark, values), DigestModel(fail_on_zero=True)).collect()
    for r in res:
        digest = stub(r.prompt)
        if digest[2] == "0":
            assert r.response is None and "ModelError" in r.error
        else:
            assert r.response == digest and r.error is None


def test_lengths_follow_the_text(spark):
    done = C.collect_prompt_table(prompts_df(spark, ["ab\U0001F600"]), EchoModel(2), work_dir(spark, "echo") + "/p")
    row = done.records.first()
    assert (row.response, row.prompt_len, row.response_len) == ("ab\U0001F600ab\U0001F600", 3, 6)


def test_source_override(spark):
    df = prompts_df(spark, ["a", "b"], source="row")
    kept = C.collect_prompt_table(df, DigestModel(), work_dir(spark, "src") + "/p").records
    over = C.collect_prompt_table(df, DigestModel(), work_dir(spark, "src") + "/p", source="").records
    assert {r.source for r in kept.collect()} == {"row"}
    assert {r.source for r in over.collect()} == {""}
