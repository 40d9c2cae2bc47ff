"""Training documents that hold benchmark items, found with BM25 and block-max WAND.

The test items are indexed by their runs of three words. Every passage of every
document is a query: its runs are looked up, and WAND walks the posting lists
past all items that cannot reach the threshold, by the best score a list or
one of its blocks could still add. Scores are relative to what the item itself
would score, so one threshold fits short and long items. An item that is
retrieved counts only if the passage covers both its question and its answer.

The index is sent to the executors. Items beyond ``ITEM_CHARS`` characters are
searched in several passes with an index each, so its size stays bounded.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.session import materialize, work_dir

RUN = 3
#: The fewest runs of a question or an answer. A changed word breaks up to RUN of them, so half are left.
PART_RUNS = 2 * RUN
BLOCK = 64
PASSAGE = 256
ITEM_CHARS = 50_000_000
K1, B = 1.2, 0.75
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")


@dataclass
class Postings:
    """The items that hold a run, ascending, what the run adds to each one's score, and the most it adds per block."""

    items: list[int] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    block_best: list[float] = field(default_factory=list)
    best: float = 0.0


@dataclass
class Index:
    """An inverted index of test items; items are numbered in the order of ``ids``."""

    ids: list
    words: dict[str, int]
    pairs: np.ndarray
    runs: np.ndarray
    postings: list[Postings]
    questions: list[set[int]]
    answers: list[set[int]]
    passage: int


def build_index(items: list[tuple[object, str, str]]) -> Index:
    """Index ``(id, question, answer)`` items; items without a word cannot be found and are left out."""
    split = [(i, WORD.findall(q.lower()), WORD.findall(a.lower())) for i, q, a in items]
    split = [(i, q, a) for i, q, a in split if q or a]
    words = {w: n for n, w in enumerate(dict.fromkeys(w for _, q, a in split for w in q + a))}
    numbered = [_padded(np.array([words[w] for w in q + a], np.int64), len(words)) for _, q, a in split]
    pairs = np.unique(np.concatenate([n[:-2] * (len(words) + 1) + n[1:-1] for n in numbered])) if numbered else np.empty(0, np.int64)
    keys = [_runs(n, len(words), pairs) for n in numbered]
    runs = np.unique(np.concatenate(keys)) if keys else np.empty(0, np.int64)
    numbers = [np.searchsorted(runs, k).tolist() for k in keys]
    found_in = Counter(n for ns in numbers for n in set(ns))
    mean = sum(map(len, numbers)) / max(1, len(numbers))
    postings = [Postings() for _ in runs]
    questions, answers = [], []
    for item, ((_, question, _), ns) in enumerate(zip(split, numbers)):
        scores = {}
        for n, times in Counter(ns).items():
            rarity = math.log(1 + (len(split) - found_in[n] + 0.5) / (found_in[n] + 0.5))
            scores[n] = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * len(ns) / mean))
        own = sum(scores.values())
        for n, score in scores.items():
            postings[n].items.append(item)
            postings[n].scores.append(score / own)
        cut = max(0, len(question) - RUN + 1)
        questions.append(set(ns[:cut]))
        answers.append(set(ns[cut:]))
    for p in postings:
        p.block_best = [max(p.scores[i : i + BLOCK]) for i in range(0, len(p.scores), BLOCK)]
        p.best = max(p.block_best)
    longest = max((len(q) + len(a) for _, q, a in split), default=0)
    return Index([i for i, _, _ in split], words, pairs, runs, postings, questions, answers, max(PASSAGE, 2 * longest))


def _padded(words: np.ndarray, known: int) -> np.ndarray:
    """Word numbers, filled up to one run."""
    return np.r_[words, np.full(max(0, RUN - len(words)), known)]


def _runs(words: np.ndarray, known: int, pairs: np.ndarray) -> np.ndarray:
    """A key for each run of three words, or -1 if its words or its first two together are in no item.

    Runs are keyed by the number of their first two words among ``pairs`` and
    the third word, which fits 64 bits however many words the items hold.
    """
    first, second, third = words[:-2], words[1:-1], words[2:]
    pair = np.where((first < 0) | (second < 0) | (third < 0), -1, first * (known + 1) + second)
    at = np.searchsorted(pairs, pair).clip(max=len(pairs) - 1)
    return np.where(pairs[at] == pair, at * (known + 1) + third, -1)


def retrieve(index: Index, runs: set[int], threshold: float) -> Iterator[tuple[int, float]]:
    """All items that a passage with these ``runs`` scores at ``threshold`` or above, by block-max WAND."""
    lists = [index.postings[n] for n in runs]
    at = [0] * len(lists)
    live = list(range(len(lists)))
    while live:
        live.sort(key=lambda i: lists[i].items[at[i]])
        most, pivot = 0.0, None
        for place, i in enumerate(live):
            most += lists[i].best
            if most >= threshold - 1e-9:
                pivot = place
                break
        if pivot is None:
            return
        item = lists[live[pivot]].items[at[live[pivot]]]
        near = [i for i in live if lists[i].items[at[i]] <= item]
        for i in near:
            at[i] = bisect_left(lists[i].items, item, at[i])
        here = [i for i in near if at[i] < len(lists[i].items) and lists[i].items[at[i]] == item]
        onward = item + 1
        if sum(lists[i].block_best[at[i] // BLOCK] for i in here) >= threshold - 1e-9:
            score = sum(lists[i].scores[at[i]] for i in here)
            if score >= threshold - 1e-9:
                yield item, score
        else:
            # No item up to the end of the nearest block can reach the threshold, unless another list joins in.
            ends = [lists[i].items[min(at[i] // BLOCK * BLOCK + BLOCK, len(lists[i].items)) - 1] + 1 for i in here]
            joins = [lists[i].items[at[i]] for i in live if at[i] < len(lists[i].items) and lists[i].items[at[i]] > item]
            onward = min(ends + joins)
        for i in here:
            at[i] = bisect_left(lists[i].items, onward, at[i])
        live = [i for i in live if at[i] < len(lists[i].items)]


def leaks_in(index: Index, text: str | None, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
    """For each item that ``text`` holds: its best passage's score and the covered shares of question and answer."""
    words = WORD.findall((text or "").lower())
    if not words or not len(index.runs):
        return {}
    numbers = np.fromiter(map(index.words.get, words, repeat(-1)), np.int64, len(words))
    keys = _runs(_padded(numbers, len(index.words)), len(index.words), index.pairs)
    known = np.flatnonzero(keys >= 0)
    numbers = np.searchsorted(index.runs, keys[known]).clip(max=len(index.runs) - 1)
    real = index.runs[numbers] == keys[known]
    places, numbers = known[real], numbers[real]
    found: dict[int, tuple[float, float, float]] = {}
    step = index.passage // 2
    for start in np.unique(np.r_[places // step, places // step - 1].clip(min=0)) * step if len(places) else ():
        runs = set(numbers[np.searchsorted(places, start) : np.searchsorted(places, start + index.passage)].tolist())
        for item, score in retrieve(index, runs, threshold):
            parts = [len(part & runs) / len(part) if part else 1.0 for part in (index.questions[item], index.answers[item])]
            if min(parts) >= overlap:
                found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *parts))
    return found


def split_item(text: str) -> tuple[str, str]:
    """The question and the answer of an item: its last sentence, with those before it while it is short.

    A text too short for two parts of ``PART_RUNS`` runs is all question.
    """
    starts = [m.start() for m in WORD.finditer(text)]
    if len(starts) >= 2 * PART_RUNS + RUN - 1:
        first, last = starts[PART_RUNS + RUN - 2], starts[-PART_RUNS]
        cuts = [m.end() for m in SENTENCE_END.finditer(text) if first < m.end() <= last]
        if cuts:
            return text[: cuts[-1]], text[cuts[-1] :]
    return text, ""


def _indexes(items: DataFrame, id_col: str, text_col: str) -> Iterator[bytes]:
    """Pickled indexes that together hold all items, each split into question and answer."""
    rows = items.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = materialize(rows, work_dir(items.sparkSession, "benchmark-items"))
    parts = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS + 1
    for part in range(parts):
        mine = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        found = []
        for row in mine.orderBy("id", "text").toLocalIterator():
            found.append((row["id"], *split_item(row["text"])))
        yield cloudpickle.dumps(build_index(found))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", threshold: float = 0.5, overlap: float = 0.5,
) -> DataFrame:
    """One row for each document and test item it holds.

    Returns ``id_col``, ``item_col``, ``score`` (BM25 of the best passage as a
    share of the item's own), ``question_overlap`` and ``answer_overlap``.
    Documents without a leak give no row. Null and empty texts hold nothing and
    items without a word are never found. Equal documents or items are reported
    one by one. Other input columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double"

    def search(batches: Iterator[pa.RecordBatch], packed) -> Iterator[pa.RecordBatch]:
        index = cloudpickle.loads(packed.value)
        for batch in batches:
            found = [
                (at, index.ids[item], *scores)
                for at, text in enumerate(batch.column(1))
                for item, scores in leaks_in(index, text.as_py(), threshold, overlap).items()
            ]
            columns = [list(c) for c in zip(*found)] or [[]] * 5
            ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns[1:])], ["id", "item", "score", "question_overlap", "answer_overlap"])

    send = docs.sparkSession.sparkContext.broadcast
    passes = [rows.mapInArrow(partial(search, packed=send(i)), schema) for i in _indexes(items, item_col, item_text_col)]
    return reduce(DataFrame.union, passes).withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text holds a test item; all columns are kept and nothing is shuffled."""

    def is_clean(packed) -> Callable[[str], Column]:
        @F.arrow_udf("boolean")
        def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = cloudpickle.loads(packed.value)
            for batch in texts:
                yield pa.array([not leaks_in(index, text.as_py(), threshold, overlap) for text in batch], pa.bool_())

        return clean

    for index in _indexes(items, item_col, item_text_col):
        docs = docs.filter(is_clean(docs.sparkSession.sparkContext.broadcast(index))(text_col))
    return docs
