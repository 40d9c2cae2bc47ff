"""Pairs out of transcripts and prompt files, against plain-Python readings of the same rows."""

import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pairsmith.models import DigestModel
from pairsmith.operators import prepare as P
from pairsmith.plans import collect as C
from pairsmith.plans import dataset_jobs
from pairsmith.session import work_dir
from pairsmith.sources import jsonl
from pairsmith.streaming import incremental as S
from tests.test_generate import CountingModel, calls
from tests.test_line_jobs_brute_force import WS

CONTROLS = re.compile(r"[\x00-\x08\x0b-\x1f]")
SETTINGS = {"max_tokens": -1, "temperature": 0.5}


def exchanges(text):
    parts = re.split("(<human>: |<bot>:)", text)[1:]
    turns = list(zip(parts[::2], (p.strip(WS) for p in parts[1::2])))
    for (tag, question), (next_tag, answer) in zip(turns, turns[1:]):
        if tag == "<human>: " and next_tag == "<bot>:" and question and answer:
            yield CONTROLS.sub("", question)[:4096], answer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transcripts_to_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = set()
    for row in pq.read_table(os.path.join(tables, "transcripts.parquet")).to_pylist():
        source = (row["metadata"] or {}).get("source")
        if row["text"] is not None and source is not None:
            for n, (prompt, answer) in enumerate(exchanges(row["text"]), 1):
                want.add((row["transcript_id"], n, prompt, answer, source, len(prompt), len(answer)))
    got = [tuple(r) for r in dataset_jobs.transcripts_to_pairs(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_exchanges_of_a_transcript(spark):
    # a made-up transcript: a lead, an unanswered question, an empty answer and two answers in a row
    text = "lead <bot>: no<human>: a<human>: b <bot>:c<bot>: d<human>: e<bot>: <human>: f\n<bot>:g <BOT>: h"
    rows = P.transcript_exchanges(spark.createDataFrame([(text,), ("",), ("plain",)], "text string")).collect()
    assert [tuple(r) for r in rows] == [(1, "b", "c"), (2, "f", "g <BOT>: h")]


def questions(text):
    parts = re.split("(<human>: |<bot>:)", text)
    asked = [part for tag, part in zip(parts[1::2], parts[2::2]) if tag == "<human>: "] or ([] if "<human>: " in text else parts[:1])
    return [q.strip(WS) for q in asked if q.strip(WS)]


def reanswered(text, answer):
    context = ""
    for n, question in enumerate(questions(text), 1):
        reply = answer(context + question)
        context += question + reply
        yield n, question, reply


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reanswered_transcripts(spark, data_root, folder):
    tables, want = os.path.join(data_root, folder), set()
    for row in pq.read_table(os.path.join(tables, "transcripts.parquet")).to_pylist():
        source = (row["metadata"] or {}).get("source")
        if row["text"] is not None and source is not None:
            want |= {(row["transcript_id"], *exchange, source) for exchange in reanswered(row["text"], DigestModel()({}))}
    got = [tuple(r) for r in dataset_jobs.reanswer_transcripts(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_conversations_end_at_a_failed_call(spark, tmp_path):
    # made-up transcripts: many turns, a repeated row, no tags, nothing asked, no text, no source
    talk = "".join(f"<human>: question {i}<bot>: old answer" for i in range(40))
    texts = [talk, talk, "<bot>: hello<human>:  one \n<human>: two", " plain <bot>: no", "<human>: <bot>: x", "", None, "lost"]
    ids = [1, 1, 2, 3, 4, 5, 6, 7]
    rows = [(i, t, (None if t == "lost" else "s",)) for i, t in zip(ids, texts)]
    table = spark.createDataFrame(rows, "transcript_id bigint, text string, metadata struct<source: string>")
    log, out = str(tmp_path / "calls.txt"), work_dir(spark, "test_reanswer") + "/conversations"
    done = C.reanswer_transcripts(table, CountingModel(log, fail_on_zero=True), out)

    answer, made, whole, failed = DigestModel(fail_on_zero=True)({}), 0, {}, set()
    for i, text in list(zip(ids, texts))[1:6]:
        found = []
        try:
            for exchange in reanswered(text, answer):
                found.append(exchange[1:])
            whole[i] = found
        except Exception:
            made += 1
            failed.add(questions(text)[0])
        made += len(found)
    assert failed == {"question 0"} and calls(log) == made
    assert {r["transcript_id"]: list(zip(r["questions"], r["responses"])) for r in done.records.collect()} == whole
    assert {r["prompt"] for r in jsonl.read_failures(spark, jsonl.fails_path(out)).collect()} == failed
    assert {(r["transcript_id"], r["reject_reason"]) for r in done.rejected.collect()} == {(6, "missing_text"), (7, "missing_source")}
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    first, second = whole[2]
    line = {"00": first[0], "01": first[1], "02": second[0], "03": second[1], "source": "s"}
    assert len(written) == 2 and json.loads(written[0]) == line


def test_prompt_files_at_once_and_as_a_stream(spark, tmp_path):
    # made-up prompt files: equal lines, no source, a rejected line, a file in a subfolder
    lines = ['{"00": "one", "source": "s", "id": 7}', '{"00": "one", "source": "s", "id": 7}', '{"00": "two"}', "{broken"]
    files, run, log = tmp_path / "files", work_dir(spark, "test_files"), str(tmp_path / "calls.txt")
    (files / "drop-1").mkdir(parents=True)
    (files / "a.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")

    def stream():
        S.collect_prompt_files_stream(spark, str(files), run + "/stream", run + "/checkpoint", CountingModel(log), SETTINGS)

    stream()
    stream()
    (files / "drop-1" / "b.jsonl").write_text('{"00": "\\u0001three"}\n', encoding="utf-8")
    stream()
    assert calls(log) == 4
    done = C.collect_prompt_files(spark, str(files), DigestModel(), run + "/batch", SETTINGS)
    assert [r.reject_reason for r in done.rejected.collect()] == ["malformed"]
    kinds = done.results.schema["model_settings"].dataType
    written = {k: Counter(map(str, jsonl.read_pairs(spark, f"{run}/{k}", kinds).collect())) for k in ("batch", "stream")}
    assert written["batch"] == written["stream"]
    rows = jsonl.read_pairs(spark, run + "/batch", kinds).collect()
    assert sorted((r.prompt, r.source) for r in rows) == [("one", "s"), ("one", "s"), ("three", None), ("two", None)]
    assert {r.model_settings.asDict().items() == SETTINGS.items() for r in rows} == {True}


def test_extending_pairs_asks_twice_for_each_distinct_pair(spark, tmp_path):
    log = str(tmp_path / "calls.txt")
    pairs = spark.createDataFrame([("q", "a", "s"), ("q", "a", "s"), ("q", "", "s")], "prompt string, response string, source string")
    done = C.extend_pairs(pairs, CountingModel(log), work_dir(spark, "test_extend") + "/conversations")
    assert done.records.count() == 2
    assert calls(log) == 4


def test_repairing_twice_changes_nothing(spark, sf0001, tmp_path):
    repaired = dataset_jobs.repair_pair_log(spark, sf0001)
    again = repaired.selectExpr("*", "named_struct('max_tokens', max_tokens) AS model_settings").drop("max_tokens")
    again.write.parquet(str(tmp_path / "pair_log.parquet"))
    spark.read.parquet(sf0001 + "/prompts.parquet").write.parquet(str(tmp_path / "prompts.parquet"))
    twice = dataset_jobs.repair_pair_log(spark, str(tmp_path))
    assert repaired.exceptAll(twice).count() == twice.exceptAll(repaired).count() == 0
