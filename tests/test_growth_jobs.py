"""Reports on a growing collection and the withdrawal of a source, against plain Python over the same tables."""

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairsmith.operators.prepare import require_prompt
from pairsmith.plans import growth_jobs
from pairsmith.session import read_table, work_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_log_growth_is_close_to_the_exact_profile(spark, tables):
    log = pd.read_parquet(os.path.join(tables, "pair_log.parquet"))
    found = {r.run_id: r for r in growth_jobs.log_growth(spark, tables).collect()}
    assert sorted(found) == sorted(log.run_id.unique())
    for run, row in found.items():
        so_far = log[log.run_id <= run]
        lengths = so_far.response_len
        assert row.pairs == len(so_far)
        assert abs(row.distinct_prompts / so_far.prompt.nunique() - 1) <= 0.05
        for value, below, above in ((row.median_response_len, 0.49, 0.49), (row.p95_response_len, 0.94, 0.04)):
            assert value in set(lengths)
            assert (lengths <= value).mean() >= below and (lengths >= value).mean() >= above


def test_a_run_added_again_changes_nothing(spark):
    log = spark.createDataFrame([(r, f"p{i}", i) for r in (1, 2, 3) for i in range(r * 10)], "run_id bigint, prompt string, response_len bigint")
    folder = work_dir(spark, "test_growth")
    growth_jobs.profile_runs(log.where("run_id < 3"), folder)
    before = [tuple(r) for r in growth_jobs.growth(spark, folder).orderBy("run_id").collect()]
    growth_jobs.profile_runs(log.where("run_id >= 2"), folder)
    after = [tuple(r) for r in growth_jobs.growth(spark, folder).orderBy("run_id").collect()]
    assert after[:2] == before and [r[:3] for r in after] == [(1, 10, 10), (2, 30, 20), (3, 60, 30)]


def test_withdrawn_source_leaves_no_record(spark, tables):
    source = "mixhub/general_chat.jsonl"
    clean = lambda text: None if text is None else re.sub(r"[\x00-\x08\x0b-\x1f]", "", text)[:4096]
    rows = []
    for name in ("prompts", "pair_log", "conversation_log"):
        for r in read_table(spark, tables, name).collect():
            rows.append((name, None if name == "prompts" else r.run_id, r.prompt_id, r.prompt, r.source))
    for r in read_table(spark, tables, "failure_lines").selectExpr("run_id", "line").collect():
        value = spark_string(r.line)
        rows.append(("failure_lines", r.run_id, None, value, None))
    theirs = {clean(prompt) for *_, prompt, named in rows if named == source and prompt is not None}
    want = [row[:4] for row in rows if row[4] == source or not row[4] and row[3] is not None and clean(row[3]) in theirs]
    got = [tuple(r) for r in growth_jobs.withdraw_source(spark, tables, source).collect()]
    order = lambda row: tuple(str(x) for x in row)
    assert sorted(got, key=order) == sorted(want, key=order) and got


def test_named_records_are_not_gathered_for_a_withdrawal(spark):
    rows = spark.range(0, 4000, numPartitions=4).selectExpr("id prompt_id", "concat('p', id) prompt", "if(id % 4 = 0, 'a', 'b') source")
    kept = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in kept}
    folder = work_dir(spark, "test_withdraw")
    try:
        for key, value in kept.items():
            spark.conf.set(key, value)
        removed = growth_jobs.withdraw({"prompts": rows}, "a", folder)["prompts"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert removed.count() == 1000
    stays = spark.read.parquet(f"{folder}/prompts/removed=false")
    sizes = [r["count"] for r in stays.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 1000


def spark_string(line: str) -> str | None:
    import json

    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, str) else None


def test_strict_require_prompt_stops_at_a_record_without_the_key(spark):
    lines = spark.createDataFrame([(1, '{"00": null}'), (2, '{"00": [1]}')], "line_id bigint, line string")
    assert {tuple(r) for r in require_prompt(lines, strict=True).select("line_id", "kind").collect()} == {(1, "null"), (2, "array")}
    broken = lines.union(spark.createDataFrame([(3, '{"01": "a"}')], lines.schema))
    assert require_prompt(broken).count() == 2
    with pytest.raises(Exception, match="without a 00 key"):
        require_prompt(broken, strict=True).collect()
