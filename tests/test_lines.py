"""Validation of raw prompt lines, defaults of the source key, and record keys."""

from pyspark.sql import functions as F

from pairsmith.operators import prepare as P

# made-up prompt lines for the test, one per rule
LINES = [
    ('{"00": "42"}', None),
    ('{"source": "s"}', "missing_prompt"),
    ('{"00": 42}', "not_string"),
    ('{"00": null}', "not_string"),
    ('{"00": true}', "not_string"),
    ('{"00": ["a"]}', "not_string"),
    ('{"00": {"a": 1}}', "not_string"),
    ('{"00": ""}', "blank"),
    ('{"00": " \\t\\n"}', "blank"),
    ("7", "not_object"),
    ("null", "not_object"),
    ('"abc"', "not_object"),
    ('["00"]', "not_object"),
    ('[{"00": "a"}]', "not_object"),
    ('{"00":', "malformed"),
    ("", "malformed"),
    ('{"00": "a"} trailing', "malformed"),
    ("{'00': 'a'}", "malformed"),
    ('{"00": "a\tb"}', "malformed"),
    ('{"00": "x"}{"y": 1}', "malformed"),
    ('{"00": "x"}] [1', "malformed"),
    ('{"00": "\\u0000"}', None),
    ('{"00": 1, "00": "last"}', None),
    ('  {"00": "padded"}  ', None),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f.jsonl", l) for i, l in enumerate(lines)], "line_id int, file_name string, line string")


def test_reject_reasons(spark):
    got = {r.line_id: r for r in P.validate_prompt_lines(lines_df(spark, [l for l, _ in LINES])).collect()}
    assert [got[i].reject_reason for i in range(len(LINES))] == [r for _, r in LINES]
    assert got[0].prompt == "42"
    assert got[21].prompt == "\u0000"
    assert got[22].prompt == "last"
    assert all(got[i].prompt is None for i, (_, r) in enumerate(LINES) if r is not None)


def test_source_of_accepted_lines(spark):
    lines = ['{"00": "a", "source": "s"}', '{"00": "a"}', '{"00": "a", "source": null}', '{"00": "a", "source": 5}']
    got = {r.line_id: r.source for r in P.validate_prompt_lines(lines_df(spark, lines)).collect()}
    assert got == {0: "s", 1: None, 2: None, 3: None}


def test_default_source(spark):
    lines = ['{"00": "a", "k": [1]}', '{"00": "a", "source": "s"}', '{"00": "a", "source": ""}',
             '{"00": "a", "source": null}', "7", "{bad"]
    got = {r.line_id: r.source for r in P.default_source(lines_df(spark, lines), "file_name").collect()}
    assert got == {0: "f.jsonl", 1: "s", 2: "", 3: None}


def test_require_string_keeps_empty_strings(spark):
    lines = ['{"00": ""}', '{"00": 1}', '{"x": 1}', "[]", '{"00": "s"}']
    got = {r.line_id: r.prompt for r in P.require_string(lines_df(spark, lines)).collect()}
    assert got == {0: "", 4: "s"}


def test_object_keys(spark):
    from pairsmith.functions import json as J

    df = P.parse_prompt_lines(lines_df(spark, ['{"b": 1, "a": 2, "b": 3, "é": 0, "A": 1}']))
    assert df.select(J.object_keys("record")).first()[0] == ["A", "a", "b", "é"]


def test_string_literal_lines(spark):
    from pairsmith.functions import json as J

    df = spark.createDataFrame([('"a\\nb"',), ('"cut',), ("5",), ('"x" "y"',), ('"é\\u00e9"',)], "line string")
    assert [r[0] for r in df.select(J.string_literal("line")).collect()] == ["a\nb", None, None, None, "éé"]


def test_require_prompt_strict_fails_the_job(spark):
    import pytest

    ok = lines_df(spark, ['{"00": 1}', '{"00": "a"}'])
    assert P.require_prompt(ok, strict=True).count() == 2
    bad = lines_df(spark, ['{"00": "a"}', '{"x": 1}'])
    assert P.require_prompt(bad).count() == 1
    with pytest.raises(Exception, match="without a 00 key"):
        P.require_prompt(bad, strict=True).collect()


def test_transcript_json_lines_reader(spark, tmp_path):
    from pairsmith.sources import jsonl

    path = tmp_path / "in.jsonl"
    # made-up transcript lines for the test: extra keys, missing metadata, a broken line
    path.write_text(
        '{"text": "<human>: Q1\\n<bot>: A1", "metadata": {"source": "s", "x": 1}, "extra": 5}\n'
        '{"text": "<human>: Q2"}\n'
        "not json\n",
        encoding="utf-8",
    )
    rows = jsonl.read_transcripts(spark, str(path)).collect()
    assert [(r.text, r.metadata.source if r.metadata else None) for r in rows[:2]] == [
        ("<human>: Q1\n<bot>: A1", "s"), ("<human>: Q2", None)]
    assert rows[2]._corrupt_record == "not json"


def test_converter_over_transcript_json_lines(spark, tmp_path):
    from pairsmith.plans import prompt_jobs
    from pairsmith.sources import jsonl

    path = tmp_path / "transcripts.jsonl"
    # made-up transcript lines for the test: a good one, a repeat, nulls, a missing key, a broken line
    path.write_text(
        '{"transcript_id": 1, "text": "<human>: old\\n<bot>: a\\n<human>:  Q? \\n<bot>: b", "metadata": {"source": "s"}}\n'
        '{"transcript_id": 1, "text": "<human>: old\\n<bot>: a\\n<human>:  Q? \\n<bot>: b", "metadata": {"source": "s"}}\n'
        '{"transcript_id": 2, "text": null, "metadata": {"source": "s"}}\n'
        '{"transcript_id": 3, "text": "plain"}\n'
        '{"transcript_id": 4, "text": "<human>: hi", "metadata": {"source": null}}\n'
        "{broken\n",
        encoding="utf-8",
    )
    out, rejects = str(tmp_path / "prompts"), str(tmp_path / "rejects")
    got = sorted(tuple(r) for r in prompt_jobs.convert_transcript_files(spark, str(path), out, rejects).collect())
    assert got == [(1, "Q?", "s"), (1, "Q?", "s")]
    quarantined = [(r.transcript_id if r.transcript_id is not None else -1, r.status)
                   for r in spark.read.parquet(rejects).collect()]
    assert sorted(quarantined) == [(-1, "malformed"), (2, "missing_text"), (3, "missing_source"), (4, "missing_source")]
    assert sorted(tuple(r) for r in jsonl.read_prompt_records(spark, out).collect()) == [("Q?", "s"), ("Q?", "s")]
