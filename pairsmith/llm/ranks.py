"""Exact ranks of rows in large groups, without sorting a group in one task.

Rows carry a number from 0 to 1 that orders them and is spread evenly, such as
a hash. It cuts each group into buckets of bounded size; a row's rank is the
count of the rows in earlier buckets plus its place in its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.session import materialize

BUCKET_ROWS = 2000


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1, in no particular order."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def bucket_count(rows: int) -> int:
    """How many buckets keep each to about ``BUCKET_ROWS`` rows."""
    return rows // BUCKET_ROWS + 1


def bucket_of(place: Column, buckets: int) -> Column:
    """The bucket of a row whose ``place`` in the order is a number from 0 to 1."""
    return F.least(F.floor(place * buckets), F.lit(buckets - 1)).cast("int")


def add_ranks(rows: DataFrame, within: list[str], order: list[str], path: str) -> DataFrame:
    """Add each row's ``rank`` from 0 in its group ``within`` and the group's ``size``.

    ``rows`` has a column ``bucket`` that rises with the ``order`` columns. The
    bucket counts are stored at ``path``.
    """
    keys = [*within, "bucket"]
    group = Window.partitionBy(*within)
    up_to = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    starts = counts.select(*keys, (F.sum("n").over(up_to) - F.col("n")).alias("start"), F.sum("n").over(group).alias("size"))
    starts = materialize(starts, path).select(*[F.col(k).alias(f"of_{k}") for k in keys], "start", "size")
    in_bucket = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    ranked = rows.withColumn("place", in_bucket).join(starts, same)
    return ranked.withColumn("rank", F.col("start") + F.col("place") - 1).drop("start", "place", *starts.columns[: len(keys)])
