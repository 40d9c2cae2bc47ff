"""Exact places of rows in ordered groups, however large a group is.

Rows are dealt to range partitions and sorted there, so a large group is spread
over many tasks. A row's place is the count of the group's rows in earlier parts
plus its place in its own part; the counts are one row per part and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.session import materialize

#: Rows of a range partition, and of a part of it that one Python call may hold.
PARTITION_ROWS = 1_000_000
PART_ROWS = 50_000


def in_order(rows: DataFrame, group: str, order: list[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` (a stored table) with ``part`` and ``place``, from 0 in each ``group``, and the table of runs.

    A run is what one part holds of one group: ``part``, the group, ``first``
    and ``until`` (its places) and ``size`` (of the whole group). Groups are
    sorted as well, and no group may be null. Rows that are equal in ``order``
    get any order among themselves, the same one in both tables.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // PARTITION_ROWS + 1)
    placed = rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    placed = materialize(placed.withColumn("at", F.monotonically_increasing_id()), f"{folder}/ordered")
    placed = placed.withColumn("part", F.call_function("div", F.col("at"), F.lit(PART_ROWS).cast("bigint")))

    runs = placed.groupBy("part", group).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    until = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = runs.select("part", group, "start", (until - F.col("n")).alias("first"), until.alias("until"), F.sum("n").over(whole).alias("size"))
    runs = materialize(runs, f"{folder}/runs")
    starts = runs.select("part", group, (F.col("first") - F.col("start")).alias("shift"))
    placed = placed.join(starts, ["part", group]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("at", "shift"), runs.drop("start")
