"""Whole documents packed into as few token sequences as possible, by patterns of lengths.

Only documents longer than a sequence are cut, so what matters is how many
pieces there are of each exact length. From that histogram, patterns of two or
three lengths that fill a sequence exactly are enumerated, non-negative least
squares finds how often to repeat each, the repeats are rounded down, and the
remaining pieces, longest first, go where they fit best. The plan's size
depends on the sequence length only, not on the number of documents. Spark
numbers the pieces of each length and looks up the place planned for each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.ordering import in_order
from pairsmith.session import materialize, work_dir

#: So many of the most frequent lengths serve as the middle part of a pattern.
MIDDLE_LENGTHS = 32
#: Patterns are added to the fit in so many steps of at most so many.
FIT_STEPS, PATTERNS_AT_ONCE = 12, 256

PLACES = "of bigint, from_place bigint, to_place bigint, first_sequence bigint, offset bigint"


def pack_whole(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each piece starts in its sequence.

    ``length`` (1 to ``window``) is the only column that is read; the others are
    carried along, and earlier columns of the two new names are replaced. Equal
    rows keep separate places, sequences have no gaps, and no pieces give no rows.
    """
    folder = work_dir(pieces.sparkSession, "whole-packing")
    kept = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    rows = pieces.select(kept.alias("row"), F.col("length").cast("bigint").alias("of"), F.monotonically_increasing_id().alias("number"))
    rows, runs = in_order(materialize(rows, f"{folder}/pieces"), "of", ["number"], folder)
    histogram = np.zeros(window + 1, np.int64)
    for row in runs.select("of", "size").distinct().collect():
        histogram[row["of"]] = row["size"]

    places = F.broadcast(rows.sparkSession.createDataFrame(plan(histogram), PLACES))
    placed = rows.join(places, (rows["of"] == places["of"]) & (F.col("place") >= F.col("from_place")) & (F.col("place") < F.col("to_place")))
    return placed.select("row.*", (F.col("first_sequence") + F.col("place") - F.col("from_place")).alias("sequence_id"), "offset")


def plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces of ``histogram`` (how many there are of each length).

    Each tuple puts the pieces of one length, from one number up to another,
    into as many consecutive sequences at the same offset.
    """
    window, left = len(histogram) - 1, histogram.copy()
    places, used, sequences = [], np.zeros(len(histogram), np.int64), 0

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        places.append((int(length), int(used[length]), int(used[length] + times), int(sequence), int(offset)))
        used[length] += times
        left[length] -= times

    patterns = full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    for at in np.argsort(-repeats, kind="stable"):
        parts = patterns[at][patterns[at] > 0]
        lengths, counts = np.unique(parts, return_counts=True)
        times = min(int(repeats[at]), int((left[lengths] // counts).min()))
        if times > 0:
            for part, offset in zip(parts, np.cumsum(parts) - parts):
                put(part, times, sequences, offset)
            sequences += times

    rooms = defaultdict(list)  # free tokens -> runs of sequences: the first one and how many
    for length in np.flatnonzero(left)[::-1]:
        length = int(length)
        for room in range(length, window):
            while rooms[room] and left[length]:
                first, many = rooms[room].pop()
                times = min(many, int(left[length]))
                put(length, times, first, window - room)
                rooms[room - length].append((first, times))
                if many > times:
                    rooms[room].append((first + times, many - times))
        each = window // length
        while left[length]:
            many, fill = max(1, int(left[length]) // each), min(each, int(left[length]))
            for i in range(fill):
                put(length, many, sequences, i * length)
            rooms[window - fill * length].append((sequences, many))
            sequences += many
    return places


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Two or three lengths of ``histogram`` that add up to a full sequence, padded with zeros; each pattern once."""
    window, there = len(histogram) - 1, histogram > 0
    there[0] = True
    lengths = np.flatnonzero(there[:window])
    common = lengths[np.argsort(-histogram[lengths], kind="stable")[:MIDDLE_LENGTHS]]
    long, middle = np.meshgrid(lengths, np.union1d(common, [0]), indexing="ij")
    rest = window - long - middle
    fits = (rest >= 0) & (rest <= long) & there[np.maximum(rest, 0)]
    return np.unique(np.sort(np.stack([long[fits], middle[fits], rest[fits]], axis=1), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern: non-negative least squares against the histogram, by active sets.

    Each step takes in the patterns that the remaining pieces ask for most, no
    two of them with a length in common, solves for all taken so far and drops
    those that come out negative.
    """
    target = histogram.astype(float)
    target[0] = 0
    repeats, active = np.zeros(len(patterns)), np.zeros(len(patterns), bool)
    for _ in range(FIT_STEPS if len(patterns) else 0):
        missing = target.copy()
        np.subtract.at(missing, patterns, repeats[:, None])
        missing[0] = 0
        wish = np.where(active, 0, missing[patterns].sum(1))
        taken, new = np.zeros(len(histogram), bool), []
        for at in np.argsort(-wish, kind="stable")[: 8 * PATTERNS_AT_ONCE]:
            parts = patterns[at][patterns[at] > 0]
            if wish[at] > 1e-6 and len(new) < PATTERNS_AT_ONCE and not taken[parts].any():
                taken[parts] = True
                new.append(at)
        if not new:
            break
        active[new] = True
        while active.any():
            chosen = np.flatnonzero(active)
            columns = np.zeros((len(histogram), len(chosen)))
            np.add.at(columns, (patterns[chosen], np.arange(len(chosen))[:, None]), 1)
            columns[0] = 0
            solved = np.linalg.solve(columns.T @ columns + 1e-9 * np.eye(len(chosen)), columns.T @ target)
            active[chosen[solved < 0]] = False
            if solved.min() >= 0:
                repeats[:] = 0
                repeats[chosen] = solved
                break
    return repeats
