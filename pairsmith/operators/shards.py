"""Consecutive shards of a fixed size, ranked by id, without a single-partition window.

A global ``row_number`` over the whole table would pull every row into one
task. Instead each row gets a part number from approximate quantiles of the
id (``n - 1`` bounds, computed once), rows are numbered inside their part by
a window partitioned on it, and each part's offset comes from a small table
of per-part counts, one row per part, which is broadcast back. The part is a
plain expression of the id, so the numbering and the counts agree however
Spark plans, reuses or recomputes the two branches.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank``, 1.. by ascending ``id_col`` (numeric, date or timestamp; ties keep an arbitrary order; nulls first)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_date = df.schema[id_col].dataType.typeName() == "date"
    place = (F.unix_date(id_col) if is_date else F.col(id_col)).cast("double")
    placed = df.withColumn("_place", F.coalesce(place, F.lit(-math.inf)))
    # One small row of up to n values comes back to the driver.
    bounds = placed.agg(F.percentile_approx("_place", [i / n for i in range(1, n + 1)], 10_000)).first()[0] or [0.0]
    splits = [-math.inf, *sorted({b for b in bounds if math.isfinite(b)} or {0.0}), math.inf]
    # The part is found by binary search, so it costs about the same however many parts there are.
    parted = Bucketizer(splits=splits, inputCol="_place", outputCol="_part").transform(placed).drop("_place")
    numbered = parted.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(id_col).asc_nulls_first()))
    )
    counts = parted.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def assign_shards(df: DataFrame, id_col: str = "prompt_id", shard_size: int = 200) -> DataFrame:
    """Add ``shard_id = floor((rank - 1) / shard_size)``; only the last shard may be short."""
    ranked = rank_by(df, id_col)
    return ranked.withColumn("shard_id", F.floor((F.col("rank") - 1) / F.lit(shard_size)).cast("bigint")).drop("rank")
