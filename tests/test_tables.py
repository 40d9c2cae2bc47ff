"""Dedup, shards, file round trips and drop merging on rows built here."""

import pytest
from pyspark.sql import functions as F

from pairsmith.operators import prepare as P
from pairsmith.operators.shards import assign_shards, rank_by
from pairsmith.plans import drops
from pairsmith.session import work_dir
from pairsmith.sources import jsonl


def test_dedup_keeps_lowest_id(spark):
    df = spark.createDataFrame(
        [(4, "a ", "s4"), (2, "a", "s2"), (1, "a", None), (3, "A", "s3"), (5, None, "s5")],
        "prompt_id bigint, prompt string, source string",
    )
    got = sorted((r.prompt_id, r.prompt, r.source) for r in P.dedup_prompts(df).collect())
    assert got == [(1, "a", None), (3, "A", "s3"), (4, "a ", "s4")]


@pytest.mark.parametrize("n,shards", [(0, 0), (1, 1), (200, 1), (201, 2), (450, 3)])
def test_shard_counts(spark, n, shards):
    df = spark.range(n).select((F.col("id") * 7 + 3).alias("prompt_id")).repartition(5)
    out = assign_shards(df, "prompt_id", 200).collect()
    assert len({r.shard_id for r in out}) == shards and len(out) == n
    ordered = sorted(out, key=lambda r: r.prompt_id)
    assert [r.shard_id for r in ordered] == [i // 200 for i in range(n)]


def test_rank_is_dense_over_partitions(spark):
    df = spark.range(1000).select((1000 - F.col("id")).alias("k")).repartition(7)
    ranks = {r.k: r.rank for r in rank_by(df, "k", partitions=4).collect()}
    assert [ranks[k] for k in sorted(ranks)] == list(range(1, 1001))


def test_prompt_records_round_trip_and_overwrite(spark):
    # made-up prompts for the test, with controls, spaces and other scripts
    rows = [("a\u0000b\r\n ", "s"), (None, ""), ("東京 ", None), ("x", "y")]
    df = spark.createDataFrame(rows, "prompt string, source string")
    out = work_dir(spark, "test_prompts") + "/p"
    jsonl.write_prompts(df, out)
    jsonl.write_prompts(df, out)
    back = sorted(jsonl.read_prompt_records(spark, out).collect(), key=str)
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    raw = spark.read.text(out).collect()
    assert len(raw) == 4 and all(r[0].startswith('{"00":') for r in raw)
    assert any('"00":null' in r[0] for r in raw)


def test_appends_add_to_earlier_output(spark):
    df = spark.createDataFrame(
        [("p", "r", (-1,), "s", 1, 1)],
        "prompt string, response string, model_settings struct<max_tokens:bigint>, source string, prompt_len bigint, response_len bigint",
    )
    out = work_dir(spark, "test_append") + "/pairs"
    jsonl.append_pairs(df, out)
    jsonl.append_pairs(df, out)
    assert jsonl.read_pairs(spark, out).count() == 2
    fails = jsonl.fails_path(out)
    jsonl.append_failures(spark.createDataFrame([('he said "hi"\n',)], "prompt string"), fails)
    assert spark.read.text(fails).first()[0] == '"he said \\"hi\\"\\n"'
    assert jsonl.read_failures(spark, fails).first().prompt == 'he said "hi"\n'


def test_merging_drops(spark):
    # made-up drops for the test: the same prompt in three drops, one drop merged twice
    lines = spark.createDataFrame(
        [
            (1, 0, '{"00": "a", "source": "s1"}'),
            (2, 0, '{"00": "b"}'),
            (3, 1, '{"00": "a", "source": "s2"}'),
            (4, 1, '{"00": ""}'),
            (5, 2, '{"00": "a"}'),
            (6, 2, "bad"),
        ],
        "line_id bigint, batch_no bigint, line string",
    )
    table = work_dir(spark, "test_drops")
    for drop in (0, 1, 0, 2):
        drops.merge_drops(lines.where(F.col("batch_no") == drop), table)
    got = {r.prompt: tuple(r)[1:] for r in drops.prompt_table(spark, table).collect()}
    assert got == {"a": (1, 0, 2, 3, "s1"), "b": (2, 0, 0, 1, None)}


def test_merging_drops_together_equals_one_at_a_time(spark):
    # made-up drops for the test: a prompt in every drop, blanks and a broken line
    rows = [(d * 10 + i, d, '{"00": "%s", "source": "s%d"}' % ("a" if i == 0 else f"p{(d + i) % 4}", d))
            for d in range(6) for i in range(4)] + [(99, 2, '{"00": " "}'), (98, 3, "{")]
    lines = spark.createDataFrame(rows, "line_id bigint, batch_no bigint, line string")
    one, many = work_dir(spark, "test_drops_one"), work_dir(spark, "test_drops_many")
    for d in (5, 0, 3, 1, 4, 2):
        drops.merge_drops(lines.where(F.col("batch_no") == d), one)
    drops.merge_drops(lines.where("batch_no <= 3"), many)
    drops.merge_drops(lines.where("batch_no >= 2"), many)

    def table(t):
        return sorted(tuple(r) for r in drops.prompt_table(spark, t).collect())

    assert table(one) == table(many)
    assert table(one)[0] == ("a", 0, 0, 5, 6, "s0")
    drops.merge_drops(lines.where("batch_no = 9"), work_dir(spark, "test_no_drops"))


def test_shards_stay_consecutive_when_later_steps_carry_other_columns(spark):
    # made-up prompts for the test; the extra text column keeps the two halves of the ranking
    # from sharing one exchange, which once let them see different partitionings
    from pairsmith.operators.shards import assign_shards

    rows = [(i * 7 + 3, f"text {i % 13}") for i in range(6000)]
    df = spark.createDataFrame(rows, "prompt_id bigint, text string").repartition(4)
    sharded = assign_shards(df, "prompt_id", 200)
    sizes = sharded.groupBy("shard_id").agg(F.count("*").alias("n"), F.max(F.length("text")).alias("w"),
                                             F.min("prompt_id").alias("lo"), F.max("prompt_id").alias("hi"))
    got = sorted((r.shard_id, r.n, r.lo, r.hi) for r in sizes.collect())
    assert got == [(s, 200, s * 1400 + 3, (s * 200 + 199) * 7 + 3) for s in range(30)]
