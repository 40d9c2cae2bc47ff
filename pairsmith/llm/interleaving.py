"""Shards that all carry the corpus's mixture: proportional stratified interleaving.

Each stratum's rows are shuffled by a seeded hash and ranked. A row's rank as a
fraction of its stratum says where it belongs in the whole order, so every
stretch of that order holds each stratum in proportion, and cutting it into
equal runs gives shards of the same mixture. Ranks are exact but never sorted
in one task: rows are counted in small buckets of the key, and a row's rank is
its bucket's first rank plus its place in the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.ranks import add_ranks, bucket_of, bucket_count, unit_interval
from pairsmith.session import materialize, work_dir


def interleave(rows: DataFrame, stratum: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard from 0, without gaps.

    Shard sizes differ by one row at most; with fewer rows than shards some
    shards stay empty. ``key`` seeds the shuffle, so that the same rows give
    the same shards; rows with a null key are shuffled by their place in the
    input. Null strata form one stratum. Equal rows keep separate slots. Input
    columns named ``shard`` or ``slot`` are replaced. Every column of ``rows``
    is shuffled twice, so pass only those that the shards need.
    """
    folder = work_dir(rows.sparkSession, "interleave")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    mixed = F.xxhash64(F.lit(seed), F.coalesce(F.col(key).cast("string"), F.monotonically_increasing_id().cast("string")))
    flat = rows.select(F.struct(*kept).alias("row"), F.col(stratum).cast("string").alias("stratum"), mixed.alias("mixed"))
    flat = materialize(flat, f"{folder}/rows")
    total = flat.count()
    buckets = bucket_count(total)

    place = unit_interval(F.col("mixed"))
    ranked = add_ranks(flat.withColumn("bucket", bucket_of(place, buckets)), ["stratum"], ["mixed"], f"{folder}/strata")
    shift = unit_interval(F.xxhash64("stratum", F.lit(seed)))
    ranked = ranked.withColumn("fraction", (F.col("rank") + shift) / F.col("size")).drop("bucket", "rank", "size")
    ranked = materialize(ranked.withColumn("bucket", bucket_of(F.col("fraction"), buckets)), f"{folder}/fractions")

    placed = add_ranks(ranked, [], ["fraction", "stratum", "mixed"], f"{folder}/order")
    count, parts = F.lit(total).cast("bigint"), F.lit(shards).cast("bigint")
    shard = F.call_function("div", F.col("rank") * parts, count)
    first = F.call_function("div", F.col("shard") * count + parts - 1, parts)
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int"), (F.col("rank") - first).alias("slot"))
