"""Physical plan properties that keep the jobs fast at scale: costly expressions run once per
row, hot keys are combined before the shuffle, and steps meant to be narrow stay narrow."""

from pyspark.sql import functions as F

from pairsmith.functions import text as T
from pairsmith.models import DigestModel
from pairsmith.operators import generate as G
from pairsmith.operators import prepare as P


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines_df(spark):
    # made-up prompt lines for the test
    rows = [(1, 0, '{"00": "a"}'), (2, 0, '{"00": " "}'), (3, 1, "{"), (4, 1, '{"00": "a", "source": "s"}')]
    return spark.createDataFrame(rows, "line_id bigint, batch_no bigint, line string")


def test_a_filtered_line_table_parses_each_line_once(spark):
    accepted, _ = P.split_rejects(P.validate_prompt_lines(lines_df(spark)))
    kept = accepted.where(F.col("prompt") != "b")
    assert executed(kept).count("parseJson(") == 1
    assert executed(P.default_source(lines_df(spark), "line")).count("parseJson(") == 1


def test_a_filtered_cleaned_prompt_is_cleaned_once(spark):
    prompts = spark.createDataFrame([(1, "<p>a</p>", "s"), (2, "**b**", "s")], "prompt_id bigint, prompt string, source string")
    cleaned = P.clean_prompts(prompts)
    plan = executed(cleaned)
    assert plan.count("<script") == 1
    assert plan.count(T.MARKDOWN_RULES[0][0]) == 1


def test_dedup_combines_copies_before_the_shuffle(spark):
    prompts = spark.createDataFrame([(i, "hot" if i % 3 else f"p{i}", "s") for i in range(30)],
                                    "prompt_id bigint, prompt string, source string")
    plan = executed(P.dedup_prompts(prompts))
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning")  # deeper in the tree: below it


def test_the_model_stage_has_an_explicit_partition_count(spark):
    prompts = spark.createDataFrame([(1, "a")], "prompt_id bigint, prompt string").groupBy("prompt").agg(
        F.min("prompt_id").alias("prompt_id")
    )
    plan = executed(G.generate_response(prompts, DigestModel()))
    assert "RoundRobinPartitioning" in plan and "REPARTITION_BY_NUM" in plan


def test_spread_only_splits_inputs_with_fewer_partitions_than_slots(spark):
    from pairsmith.operators.compute import spread

    slots = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == slots
    large = spark.range(100).repartition(slots + 3)
    assert spread(large) is large


def test_compute_once_replaces_columns_and_keeps_every_row(spark):
    from pairsmith.operators.compute import compute_once

    df = spark.createDataFrame([(1, " a "), (2, None)], "id bigint, text string")
    out = compute_once(df, {"text": F.trim("text"), "n": F.length("text")})
    assert out.columns == ["id", "text", "n"]
    assert sorted((tuple(r) for r in out.collect()), key=lambda r: r[0]) == [(1, "a", 3), (2, None, None)]
