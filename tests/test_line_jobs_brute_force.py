"""Jobs over raw prompt lines against a plain-Python reading of the same lines.

Python's ``json`` module keeps the last of repeated keys, as the jobs do, so it
can judge every line independently: the tables' own lines, odd rows included.
"""

import hashlib
import json
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from pairsmith.plans import drops, line_jobs, model_jobs

# White space a blank prompt consists of: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
LONE_SURROGATE = re.compile("[\ud800-\udfff]")
REASONS = ["malformed", "not_object", "missing_prompt", "not_string", "blank"]


def _no_constants(token):
    raise ValueError(token)


def _text(s):
    return LONE_SURROGATE.sub("?", s)


def _type(v):
    if isinstance(v, str):
        return "string"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def judge(line):
    """(kind, reject_reason, prompt, source, mapper_source or '<absent>', keys) of one raw line."""
    try:
        v = json.loads(line, parse_constant=_no_constants)
    except (ValueError, TypeError):
        return "malformed", "malformed", None, None, None, None
    if not isinstance(v, dict):
        return "not_object", "not_object", None, None, None, None
    keys = sorted({_text(k) for k in v}, key=lambda k: [ord(c) for c in k])
    src = v.get("source")
    source = _text(src) if isinstance(src, str) else None
    mapper = "<absent>" if "source" not in v else (None if src is None else _text(src) if isinstance(src, str) else "<other>")
    if "00" not in v:
        return "absent", "missing_prompt", None, source, mapper, keys
    value = v["00"]
    kind = _type(value)
    if kind != "string":
        return kind, "not_string", None, source, mapper, keys
    prompt = _text(value)
    if prompt.strip(WS) == "":
        return kind, "blank", None, source, mapper, keys
    return kind, None, prompt, source, mapper, keys


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    lines = pd.read_parquet(os.path.join(path, "prompt_lines.parquet"))
    judged = [judge(l) if l is not None else ("malformed", "malformed", None, None, None, None) for l in lines["line"]]
    cols = ["kind", "reject_reason", "prompt", "source", "mapper_source", "keys"]
    return path, lines.join(pd.DataFrame(judged, columns=cols, index=lines.index))


def _rows(df, cols):
    return Counter(tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r) for r in df[cols].itertuples(index=False))


def test_validate_prompt_lines(spark, tables):
    path, want = tables
    got = line_jobs.validate_prompt_lines(spark, path).toPandas()
    assert _rows(got, ["line_id", "reject_reason", "prompt"]) == _rows(want, ["line_id", "reject_reason", "prompt"])


def test_read_prompt_lines(spark, tables):
    path, want = tables
    got = line_jobs.read_prompt_lines(spark, path).toPandas()
    want = want.assign(prompt=[p if k == "string" and r is None or k == "string" and r == "blank" else None
                               for k, r, p in zip(want.kind, want.reject_reason, want.prompt)])
    # a blank 00 string is still a string: take it from the line itself
    blank = want.reject_reason == "blank"
    want.loc[blank, "prompt"] = [_text(json.loads(l)["00"]) for l in want.loc[blank, "line"]]
    assert _rows(got, ["line_id", "kind", "prompt"]) == _rows(want, ["line_id", "kind", "prompt"])


def test_count_records_and_keys(spark, tables):
    path, want = tables
    objects = want[~want.kind.isin(["malformed", "not_object"])]
    got = line_jobs.count_records(spark, path).first()
    assert (got.records, got.lines, got.bad_lines) == (len(objects), len(want), len(want) - len(objects))
    keys = {r.line_id: (list(r["keys"]), r.n_keys, r.has_source) for r in line_jobs.read_records(spark, path).collect()}
    assert keys == {i: (k, len(k), "source" in k) for i, k in zip(objects.line_id, objects["keys"])}


def test_require_string_and_default_source(spark, tables):
    path, want = tables
    strings = want[want.kind == "string"]
    got = {r.line_id: r.prompt for r in line_jobs.require_string(spark, path).collect()}
    assert set(got) == set(strings.line_id)
    assert all(got[i] == p for i, p in zip(strings.line_id, strings.prompt) if p is not None)
    objects = want[~want.kind.isin(["malformed", "not_object"])]
    sources = {r.line_id: r.source for r in line_jobs.default_source(spark, path).collect()}
    assert set(sources) == set(objects.line_id)
    for i, f, m in zip(objects.line_id, objects.file_name, objects.mapper_source):
        if m != "<other>":
            assert sources[i] == (f if m == "<absent>" else m)


def test_drop_report(spark, tables):
    path, want = tables
    got = {r.batch_no: r for r in line_jobs.drop_report(spark, path).collect()}
    assert set(got) == set(want.batch_no)
    for b, g in want.groupby("batch_no"):
        r = got[b]
        assert (r.files, r.lines, r.accepted) == (g.file_name.nunique(), len(g), int(g.reject_reason.isna().sum()))
        assert [r[x] for x in REASONS] == [int((g.reject_reason == x).sum()) for x in REASONS]
        assert r.first_at == g.arrived_at.min().to_pydatetime().replace(tzinfo=None)
        assert r.late_lines == int((g.arrived_at < want[want.batch_no < b].arrived_at.max()).sum())


def test_upsert_prompt_drops(spark, tables):
    path, want = tables
    accepted = want[want.reject_reason.isna()]
    # plain dicts: a pandas group by on strings holding NUL can fold "\x00" and "\x00 " together
    expected = {}
    rows = sorted(zip(accepted.batch_no, accepted.line_id, accepted.prompt, accepted.source))
    for batch_no, line_id, p, src in rows:
        if p not in expected:
            expected[p] = (int(line_id), int(batch_no), int(batch_no), 1, src)
        else:
            first_line, first_batch, _, n, first_src = expected[p]
            expected[p] = (first_line, first_batch, int(batch_no), n + 1, first_src)
    got = {r.prompt: tuple(r)[1:] for r in drops.upsert_prompt_drops(spark, path).collect()}
    assert got == expected


CONTROLS = re.compile("[\x00-\x08\x0b-\x1f]")


def _sanitize(prompt):
    return CONTROLS.sub("", prompt)[:4096]


def _digest(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_collect_pairs(spark, tables):
    path, want = tables
    accepted = want[want.reject_reason.isna()]
    expected = Counter()
    for i, p, src in zip(accepted.line_id, accepted.prompt, accepted.source):
        s = _sanitize(p)
        r = "R:" + _digest(s)
        expected[(i, s, r, -1, src, len(s), len(r))] += 1
    cols = ["line_id", "prompt", "response", "max_tokens", "source", "prompt_len", "response_len"]
    got = Counter(tuple(r[c] for c in cols) for r in model_jobs.collect_pairs(spark, path).collect())
    assert got == expected


def test_dataset_reconciliation(spark, tables):
    path, want = tables
    outcomes = Counter(want.reject_reason.dropna())
    for p in want[want.reject_reason.isna()].prompt:
        outcomes["failed" if _digest(_sanitize(p)).startswith("0") else "succeeded"] += 1
    got = {r.outcome: r.lines for r in model_jobs.dataset_reconciliation(spark, path).collect()}
    assert got == {o: outcomes.get(o, 0) for o in REASONS + ["succeeded", "failed"]}
    assert sum(got.values()) == len(want)
