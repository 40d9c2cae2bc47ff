"""Reports and steps for a prompt collection that keeps growing, as functions of ``(spark, tables_dir)``.

They tell what the next run will cost, whether further runs still add new
prompts, and what the corpus looks like from afar, and they take a source out
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsmith.functions import json as J
from pairsmith.functions import text as T
from pairsmith.operators import corpus_map as M
from pairsmith.operators import prepare as P
from pairsmith.operators.compute import compute_once
from pairsmith.plans.collect import resume_candidates
from pairsmith.session import materialize, read_table, work_dir

#: Sizes of the sketches: distinct counts are off by about 1 %, ranks of quantiles by about 0.3 %.
DISTINCT_BITS = 14
QUANTILE_ITEMS = 1000

ZOOMS = 8


# ------------------------------------------------------------- pair log

def profile_runs(log: DataFrame, folder: str) -> None:
    """Store what each run in ``log`` adds to the profile: its rows, and sketches of its prompts and response lengths.

    All rows of a run must be given at once. Each run replaces its own folder, so adding it again changes nothing.
    """
    summed = log.groupBy("run_id").agg(
        F.count("*").alias("pairs"),
        F.hll_sketch_agg("prompt", DISTINCT_BITS).alias("prompts"),
        F.kll_sketch_agg_bigint("response_len", QUANTILE_ITEMS).alias("lengths"),
    )
    summed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(folder)


def growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored run, the profile of the log up to and with it, merged from the runs' sketches."""
    runs = spark.read.schema("pairs bigint, prompts binary, lengths binary, run_id bigint").parquet(folder)
    # One small row per run passes through this window.
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = runs.select(
        "run_id", F.sum("pairs").over(so_far).alias("pairs"), F.hll_union_agg("prompts").over(so_far).alias("prompts"),
        F.kll_merge_agg_bigint("lengths").over(so_far).alias("lengths"),
    )
    length = lambda share: F.kll_sketch_get_quantile_bigint("lengths", F.lit(share))
    return merged.select(
        "run_id", "pairs", F.hll_sketch_estimate("prompts").alias("distinct_prompts"),
        length(0.5).alias("median_response_len"), length(0.95).alias("p95_response_len"),
    )


def log_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair log after each run: pairs, distinct prompts and response lengths.

    The earlier half of the runs is added first, then the others without reading the first ones again.
    """
    log, folder = read_table(spark, tables_dir, "pair_log"), work_dir(spark, "log_growth")
    middle = F.lit(log.agg(F.floor(F.avg("run_id"))).first()[0])
    for runs in (F.col("run_id") <= middle, F.col("run_id") > middle):
        profile_runs(log.where(runs), folder)
    return growth(spark, folder)


def estimate_next_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the text that the next pair collection will send, and what to expect back.

    Sources without a name or without pairs so far are expected to get answers of the log's mean length.
    """
    prompts, log = read_table(spark, tables_dir, "prompts"), read_table(spark, tables_dir, "pair_log")
    todo = P.reject_blank(resume_candidates(prompts.select("prompt_id", "prompt", "source"), log))
    sent = todo.groupBy("source").agg(F.count("*").alias("prompts"), F.sum(T.text_length(T.sanitize("prompt"))).alias("prompt_chars"))
    answered = log.groupBy(F.col("source").alias("name")).agg(F.count("*").alias("n"), F.sum(T.text_length("response")).alias("chars"))
    whole = answered.agg((F.sum("chars") / F.sum("n")).alias("mean"))
    own = answered.where("name <> ''").select("name", (F.col("chars") / F.col("n")).alias("own"))
    expected = sent.join(own, sent["source"] == own["name"], "left").crossJoin(F.broadcast(whole))
    return expected.select("source", "prompts", "prompt_chars", (F.col("prompts") * F.coalesce("own", "mean")).alias("response_chars"))


# ------------------------------------------------------------------ map

def tiles(points: DataFrame, zooms: int = ZOOMS) -> DataFrame:
    """The tiles of a map at zooms 0 to ``zooms``, from points with ``x`` and ``y`` from -1 to 1, ``source`` and ``prompt_id``.

    Points are counted once, at the highest zoom; the others add up those counts.
    """
    edge = 1 << zooms
    at = lambda c: F.least(F.floor((F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(c).cast("double"))) + 1) / 2 * edge), F.lit(edge - 1)).cast("int")
    finest = points.groupBy(at("x").alias("x"), at("y").alias("y"), "source").agg(F.count("*").alias("n"), F.min("prompt_id").alias("id"))
    zoomed = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zooms))))
    tile = [F.call_function("div", F.col(c), F.pow(F.lit(2), F.lit(zooms) - F.col("zoom")).cast("int")).cast("int").alias(f"tile_{c}") for c in "xy"]
    sources = zoomed.groupBy("zoom", *tile, "source").agg(F.sum("n").alias("n"), F.min("id").alias("id"))
    top = F.min(F.struct((-F.col("n")).alias("minus"), F.col("source").isNull().alias("unnamed"), "source")).alias("top")
    found = sources.groupBy("zoom", "tile_x", "tile_y").agg(F.sum("n").alias("prompts"), top, F.min("id").alias("example_id"))
    return found.select("zoom", "tile_x", "tile_y", "prompts", F.col("top.source").alias("top_source"), (-F.col("top.minus")).alias("top_prompts"), "example_id")


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoomable tiles over the stored prompt vectors' first two values, coloured by the prompts' sources."""
    vectors = M.usable_vectors(read_table(spark, tables_dir, "prompt_vectors"))
    points = vectors.select("prompt_id", F.get("embedding", F.lit(0)).alias("x"), F.get("embedding", F.lit(1)).alias("y"))
    sources = read_table(spark, tables_dir, "prompts").select("prompt_id", "source")
    return materialize(tiles(points.join(sources, "prompt_id", "left")), work_dir(spark, "map_tiles") + "/tiles")


# ----------------------------------------------------------- withdrawal

def withdraw(tables: dict[str, DataFrame], source: str, folder: str) -> dict[str, DataFrame]:
    """Take ``source`` out of ``tables``, each with ``prompt`` and perhaps ``source``; returns the removed rows.

    Records without a source go too if their sanitized prompt is one of the
    withdrawn source's. Each table is written anew to ``<folder>/<name>``: what
    stays is in ``removed=false`` there, and the rest in ``removed=true``.
    """
    named = {name: df if "source" in df.columns else df.withColumn("source", F.lit(None).cast("string")) for name, df in tables.items()}
    theirs = None
    for df in named.values():
        part = df.where((F.col("source") == source) & F.col("prompt").isNotNull()).select(T.sanitize("prompt").alias("_theirs"))
        theirs = part if theirs is None else theirs.union(part)
    theirs = materialize(theirs.distinct(), f"{folder}/withdrawn_prompts")
    # Only these records need a look at their prompt; in the join, all others would meet at the null key.
    looked_up = (F.coalesce("source", F.lit("")) == "") & F.col("prompt").isNotNull()
    is_source = F.coalesce(F.col("source") == source, F.lit(False))
    removed = {}
    for name, df in named.items():
        by_source, by_prompt = df.where(~looked_up), df.where(looked_up)
        for gone, join in ((False, "left_anti"), (True, "left_semi")):
            matched = by_prompt.join(theirs, T.sanitize("prompt") == F.col("_theirs"), join)
            part = by_source.where(is_source == gone).union(matched).select(tables[name].columns)
            part.write.mode("overwrite").parquet(f"{folder}/{name}/removed={str(gone).lower()}")
        removed[name] = df.sparkSession.read.schema(part.schema).parquet(f"{folder}/{name}/removed=true")
    return removed


def withdraw_source(spark: SparkSession, tables_dir: str, source: str = "mixhub/general_chat.jsonl") -> DataFrame:
    """Every record removed from the prompts, both logs and the failure lines when ``source`` is withdrawn."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("prompts", "pair_log", "conversation_log")}
    tables["failure_lines"] = compute_once(read_table(spark, tables_dir, "failure_lines"), {"prompt": J.string_literal("line")})
    missing = {"prompts": ["run_id"], "failure_lines": ["prompt_id"]}
    out = None
    for name, df in withdraw(tables, source, work_dir(spark, "withdraw_source")).items():
        for column in missing.get(name, []):
            df = df.withColumn(column, F.lit(None).cast("bigint"))
        part = df.select(F.lit(name).alias("removed_from"), "run_id", "prompt_id", "prompt")
        out = part if out is None else out.union(part)
    return out
