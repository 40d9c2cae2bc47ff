"""Document quality by co-training: one classifier reads the text, the other the metadata.

Both start from the same labelled documents. In each round, each classifier
scores all unlabelled documents and labels those it is sure about for the other
one, so that each learns from cases that only the other view could settle. What
a fit reads of them is a bounded sample. In the end each
view is calibrated on labelled documents kept out of training, and their
calibrated log-odds are combined, so a view that says little counts for little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.llm import logistic
from pairsmith.operators.compute import compute_once
from pairsmith.session import materialize, work_dir

SYMBOLS = re.compile(r"[^\w\s.,;:'’()\"?!-]+")
CAPITALS = re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}")
METADATA_BUCKETS = 64


def text_features(text: str | None) -> list[float]:
    """How much of a text is symbols, shouting, numbers, repeated words and lines, and how long it and its words are."""
    text = text or ""
    words = text.split()
    n, size = len(words) + 1, len(text) + 1
    lines = [line for line in text.split("\n") if line]
    return [
        np.log(n),
        size / n,
        sum(map(len, SYMBOLS.findall(text))) / size,
        sum(map(len, CAPITALS.findall(text))) / size,
        text.count("!") / n,
        sum(map(text.count, "0123456789")) / size,
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(lines)) / (len(lines) + 1),
        n / (len(lines) + 1),
    ]


def metadata_flags(values: tuple) -> list[int]:
    """The flag of each metadata value, hashed among its column's ``METADATA_BUCKETS``; numbers count by their magnitude."""
    flags = []
    for column, value in enumerate(values):
        if isinstance(value, (int, float)):
            value = int(np.log2(abs(value) + 1)) if np.isfinite(value) else None
        flags.append(column * METADATA_BUCKETS + crc32(str(value).encode()) % METADATA_BUCKETS)
    return flags


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class Model:
    """The weights of both views and of their combination."""

    def __init__(self, views: list[np.ndarray], combination: np.ndarray, metadata: list[str]):
        self.views, self.combination, self.metadata = views, combination, metadata

    def quality(self, text: str) -> Column:
        """The chance, 0 to 1, that a row is of good quality, from its ``text`` column and its metadata columns."""
        views, combination = self.views, self.combination

        @F.arrow_udf("double")
        def score(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for texts, *metadata in columns:
                x = np.array([text_features(t.as_py()) for t in texts]).reshape(len(texts), -1)
                flags = np.array([metadata_flags(v) for v in _rows(metadata)], int).reshape(len(texts), -1)
                odds = np.stack(_log_odds(x, flags, views), axis=1) if len(texts) else np.empty((0, 2))
                yield pa.array(logistic.sigmoid(logistic.logit(odds, combination)))

        return score(text, *self.metadata)


def _log_odds(x: np.ndarray, flags: np.ndarray, weights: list[np.ndarray]) -> list[np.ndarray]:
    """What the text and the metadata view say of each row."""
    return [logistic.logit(x, weights[0]), weights[1][flags].sum(1) + weights[1][-1]]


def _rows(columns: list[pa.Array]) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in columns))


def train(
    docs: DataFrame, labels: DataFrame, metadata: list[str], id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_rows: int = 10_000, rounds: int = 4, sure: float = 0.98,
) -> Model:
    """Co-train on up to ``max_rows`` labelled documents, chosen by a hash of their ids, and all others.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 not); null ids and
    labels are left out. ``metadata`` names at least one column of ``docs``. In
    each of the ``rounds`` a view labels every other document of which it is at
    least ``sure``, and the other view learns from up to twice ``max_rows`` of
    them. Without labels every document scores one half.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "label").limit(max_rows).groupBy("id").agg(F.max("label").alias("label"))

    @F.arrow_udf("x array<double>, flags array<int>")
    def measured(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *values in columns:
            x = pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))
            flags = pa.array([metadata_flags(v) for v in _rows(values)], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([x, flags], ["x", "flags"])

    # Both views come from one function: with two, each task would hold two Python workers.
    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(id_col).alias("mixed"), measured(text_col, *metadata).alias("seen")
    )
    rows = materialize(rows.join(F.broadcast(known), "id", "left").drop("id"), work_dir(docs.sparkSession, "quality"))
    rows = rows.select("mixed", "label", "seen.*")
    sample = rows.filter("label IS NOT NULL").toArrow()
    if not sample.num_rows:
        return Model([np.zeros(len(text_features("")) + 1), np.zeros(METADATA_BUCKETS * len(metadata) + 1)], np.zeros(3), metadata)
    views, taught = _views(sample, len(metadata)), sample["label"].to_numpy()
    kept_out = sample["mixed"].to_numpy() % 4 == 0
    passed_on = [(x[:0], taught[:0]) for x in views]
    for left in range(rounds, -1, -1):
        weights = [logistic.fit(np.r_[x[~kept_out], more], np.r_[taught[~kept_out], y]) for x, (more, y) in zip(views, passed_on)]
        if left:
            passed_on = _exchange(rows.filter("label IS NULL"), weights, len(metadata), sure, max_rows, left)
    return Model(weights, _combination(views, weights, taught, kept_out), metadata)


def _views(rows: pa.Table, columns: int) -> list[np.ndarray]:
    flags = np.zeros((rows.num_rows, METADATA_BUCKETS * columns))
    if rows.num_rows:
        np.put_along_axis(flags, _matrix(rows["flags"].combine_chunks()), 1.0, axis=1)
    return [_matrix(rows["x"].combine_chunks()) if rows.num_rows else np.zeros((0, len(text_features("")))), flags]


def _exchange(others: DataFrame, weights: list[np.ndarray], columns: int, sure: float, max_rows: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, documents that the other one is sure about, and its labels: a sample of all such documents."""

    @F.arrow_udf("array<double>")
    def chances(x: pa.Array, flags: pa.Array) -> pa.Array:
        odds = _log_odds(_matrix(x), _matrix(flags), weights) if len(x) else [np.empty(0)] * 2
        return pa.ListArray.from_arrays(np.arange(0, 2 * len(x) + 1, 2, np.int32), pa.array(logistic.sigmoid(np.stack(odds, axis=1)).ravel()))

    scored = compute_once(others, {"chances": chances("x", "flags")})
    useful = scored.filter(F.exists("chances", lambda chance: F.abs(chance - 0.5) >= sure - 0.5))
    chosen = useful.orderBy(F.xxhash64("mixed", F.lit(seed))).limit(2 * max_rows).toArrow()
    views = _views(chosen, columns)
    said = _matrix(chosen["chances"].combine_chunks()) if chosen.num_rows else np.zeros((0, 2))
    is_sure = np.abs(said - 0.5) >= sure - 0.5
    return [(views[view][is_sure[:, 1 - view]], said[is_sure[:, 1 - view], 1 - view].round()) for view in range(2)]


def _combination(views: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray, kept_out: np.ndarray) -> np.ndarray:
    """The weights of both views' log-odds, each calibrated on the rows ``kept_out``, and the intercept."""
    odds = np.stack([logistic.logit(x, w) for x, w in zip(views, weights)], axis=1)
    rest = kept_out if kept_out.any() else np.ones(len(labels), bool)
    scales = [logistic.fit(odds[rest, i : i + 1], labels[rest]) for i in range(2)]
    calibrated = np.stack([logistic.logit(odds[:, i : i + 1], s) for i, s in enumerate(scales)], axis=1)
    joint = logistic.fit(calibrated[rest], labels[rest])
    slopes = np.array([s[0] for s in scales])
    return np.r_[joint[:2] * slopes, joint[2] + joint[:2] @ np.array([s[1] for s in scales])]
