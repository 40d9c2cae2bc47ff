"""Plan helpers for costly columns and for inputs that scan into too few tasks.

Catalyst pushes a filter below the projection that computes the columns it
reads and substitutes their expressions, and a filter gets no
common-subexpression elimination. A filter on a cleaned prompt would then
run the whole cleaning chain again, once for every reference, before the
projection runs it once more. :func:`compute_once` returns the computed
columns from a generator instead, whose output a filter cannot be pushed
below, so every later filter reads the values computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace ``columns``; each expression runs once per row, whatever filters follow.

    Replaced columns move to the end, after the untouched ones.
    """
    keep = [F.col(c) for c in df.columns if c not in columns]
    made = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(made)))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` tasks (default: the task slots) if it has fewer.

    A table stored as one large Parquet row group scans as one partition, and
    a parsing or regex-heavy stage over it would run in a single task. A frame
    that already has at least that many partitions, as any large table does,
    is returned unchanged, so this adds no shuffle at scale.
    """
    want = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
