"""Transcript, sanitizing and markup rules on small rows built here."""

import pytest
from pyspark.sql import functions as F

from pairsmith.functions import text as T
from pairsmith.operators import prepare as P


def one_col(spark, values, name="text"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, {name} string")


TRANSCRIPTS = [
    ("<human>: Q1\n<bot>: A1", "Q1"),
    ("<human>: Q1\n<bot>: A1\n<human>: Q2\n<bot>: A2", "Q2"),
    ("<human>: Q1\n<bot>: A1\n<human>: Q2", "Q2"),
    ("Background: B\n<human>: Q<bot>:A", "Q"),
    ("<human>:Q\n<bot>: A", "<human>:Q"),
    ("<Human>: Q <BOT>: A", "<Human>: Q <BOT>: A"),
    ("  plain text\n", "plain text"),
    ("<human>:  Q　\n<bot>: A", "Q"),
    ("<human>: what does <bot>: mean?\n<bot>: A", "what does"),
    ("<human>: \n<bot>: A", ""),
    ("<bot>: A", ""),
    ("<human>: Q\r\n<bot>: A", "Q"),
]


def test_transcript_prompt(spark):
    df = one_col(spark, [t for t, _ in TRANSCRIPTS] + [None])
    got = dict(df.select("id", T.transcript_prompt("text").alias("p")).collect())
    assert [got[i] for i in range(len(TRANSCRIPTS))] == [p for _, p in TRANSCRIPTS]
    assert got[len(TRANSCRIPTS)] is None


def test_transcript_prompt_agrees_with_python_split(spark):
    # made-up transcripts for the test, with tags in odd places
    texts = ["a<human>: b<human>: c<bot>:d<bot>:e", "<human>: x <bot>y", "", "<bot>:<human>: z", "\u0085 q  "]
    df = one_col(spark, texts)
    got = dict(df.select("id", T.transcript_prompt("text")).collect())
    for i, t in enumerate(texts):
        assert got[i] == t.split("<human>: ")[-1].split("<bot>:")[0].strip()


SANITIZE = [
    ("  hi  ", "  hi  "),
    ("a\r\nb\tc", "a\nb\tc"),
    ("a\u007f\u0085​b", "a\u007f\u0085​b"),
    ("\u0000\u0001", ""),
    ("​", "​"),
    ("x" * 4097, "x" * 4096),
    ("\u0000" * 10 + "x" * 4096, "x" * 4096),
    ("\U0001F600" * 4097, "\U0001F600" * 4096),
    (" " * 4096 + "x", " " * 4096),
]


def test_sanitize_prompts(spark):
    values = [v for v, _ in SANITIZE] + [" 　", "\u001c\u001f", "", None]
    df = one_col(spark, values, "prompt")
    judged = {r.id: r for r in P.sanitize_prompts(df).collect()}
    for i, (_, want) in enumerate(SANITIZE):
        assert judged[i].reject_reason is None and judged[i].prompt == want
    n = len(SANITIZE)
    assert [judged[n + k].reject_reason for k in range(4)] == ["blank", "blank", "blank", "not_string"]


def test_sanitize_matches_python_reference_rule(spark):
    from hypothesis import given, settings, strategies as st

    alphabet = st.characters(min_codepoint=0, max_codepoint=0x3100)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.text(alphabet, max_size=30), min_size=1, max_size=20))
    def check(values):
        df = one_col(spark, values, "prompt")
        got = {r.id: (r.reject_reason, r.prompt) for r in P.sanitize_prompts(df, max_chars=12).collect()}
        for i, v in enumerate(values):
            if not v.strip():
                assert got[i][0] == "blank"
            else:
                cleaned = "".join(c for c in v if ord(c) >= 32 or c in "\n\t")[:12]
                assert got[i] == (None, cleaned)

    check()


MARKUP = [
    ("<p>Hi <b>there</b></p>", "Hi there", "html"),
    ('<script>var t="</p>";</script>Q', "Q", "html"),
    ("a<br>b", "a\nb", "html"),
    ("&amp;lt;", "&lt;", "html"),
    ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2", "html"),
    ("List<String> x", "List x", "html"),
    ("<!-- c -->x&nbsp;y &copy; &middot; &unknown;", "x y © · &unknown;", "html"),
    ("# Title", "Title", "md"),
    ("**bold** and *it*", "bold and it", "md"),
    ("[text](http://example.com)", "text", "md"),
    ("snake_case_name", "snake_case_name", "md"),
    ("2 * 3 * 4", "2 * 3 * 4", "md"),
    ("2*3*4", "234", "md"),
    ("```py\nx = 1\n```\n> quote\n- item `code`", "x = 1\nquote\nitem code", "md"),
]


@pytest.mark.parametrize("text,want,kind", MARKUP)
def test_markup(spark, text, want, kind):
    fn = T.strip_html if kind == "html" else T.strip_markdown
    assert one_col(spark, [text]).select(fn("text")).first()[0] == want


def test_blank_and_whitespace(spark):
    ws = T.WS
    df = one_col(spark, [ws, ws + "a" + ws, "​", None])
    rows = df.select(T.strip_whitespace("text").alias("s"), T.is_blank("text").alias("b")).collect()
    assert [r.s for r in rows] == ["", "a", "​", None]
    assert [r.b for r in rows] == [True, False, False, None]


def test_lengths_count_code_points(spark):
    df = one_col(spark, ["\U0001F600a", "é", ""])
    out = df.select(T.text_length("text").alias("n"))
    assert [r.n for r in out.collect()] == [2, 2, 0]
    assert out.dtypes == [("n", "bigint")]


def test_requests(spark):
    df = spark.createDataFrame([("p", "r", "f")], "prompt string, response string, follow_up string")
    row = df.select(T.follow_up_request("prompt", "response"), T.second_turn_request("prompt", "response", "follow_up", "|")).first()
    assert row[0] == T.FOLLOW_UP_INSTRUCTION + "pr"
    assert row[1] == "p|r|f"


def test_long_runs_of_tags_are_removed(spark):
    long_runs = spark.createDataFrame([("a" + "<br>" * 100_000 + "b",), ("a" + "<!-- " * 2000,)], "t string")
    assert [r[0] for r in long_runs.select(T.strip_html("t")).collect()][0] == "a\nb"
