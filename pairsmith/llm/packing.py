"""Token sequences of one window each, packed by non-negative least squares over piece lengths.

Documents are cut into full windows and a shorter tail. What matters for
packing is only how many tails there are of each length, so the plan is made
from that histogram: combinations of up to three lengths that fill a window are
enumerated, non-negative least squares finds how often to repeat each so that
the histogram is used up, the counts are rounded down, and what is left is
packed greedily, longest first. The histogram has at most ``window / GRAIN``
classes whatever the number of documents. Spark then numbers the pieces of each
class and looks up the place that the plan holds for each number.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import partial
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pairsmith.llm.ordering import in_order
from pairsmith.session import materialize, work_dir

GRAIN = 8
KNOWN_WORDS = 900_000
#: One of these after a word is a token of its own.
MARKS = ",.;:!?"
TEXT_AT_ONCE = 1 << 20


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document's token ids into full windows and a tail.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor
    can read. It must ignore white space and the case of letters and part
    letters from marks, so that words can be encoded one by one; a file that
    doesn't raises a ``ValueError``. ``end_id`` closes each
    document. Returns ``id_col``, ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit integers) and ``doc_tokens`` for each piece; a null or
    empty text gives one piece that holds the closing id.
    """
    model, sample = Tokenizer.from_file(tokenizer), "Two words, a third; and\nmore: IDS\u00c9 x?"
    if next(_encode([_words(sample)], model, {})) != _pack_ids(model.encode(sample, add_special_tokens=False).ids):
        raise ValueError(f"{tokenizer} doesn't encode words one by one")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = partial(_cut_batches, tokenizer=tokenizer, window=window, end=np.array([end_id], "<u4").tobytes())
    pieces = rows.mapInArrow(cut, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")
    return pieces.withColumnRenamed("id", id_col)


def _cut_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end: bytes) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model, known = Tokenizer.from_file(tokenizer), {}
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            texts, size = [], 0
            while at + len(texts) < batch.num_rows and size < TEXT_AT_ONCE:
                text = batch.column(1)[at + len(texts)].as_py()
                texts.append(_words(text))
                size += len(text)
            owners, starts, pieces, totals = [], [], [], []
            for i, ids in enumerate(_encode(texts, model, known)):
                ids += end
                cuts = range(0, len(ids), 4 * window)
                owners += [at + i] * len(cuts)
                starts += [cut // 4 for cut in cuts]
                pieces += [ids[cut : cut + 4 * window] for cut in cuts]
                totals += [len(ids) // 4] * len(cuts)
            columns = [batch.column(0).take(pa.array(owners)), starts, [len(p) // 4 for p in pieces], pa.array(pieces, pa.binary()), totals]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns], ["id", "start", "length", "ids", "doc_tokens"])
            at += len(texts)


def _words(text: str) -> list[str]:
    """The text between spaces and line ends, in lower case letter by letter.

    Special tokens stay as they are, and so do words whose small letters join
    with their marks where the capitals don't: the tokenizer joins first.
    """
    words = normalize("NFC", text).replace("\n", " ").replace("Σ", "σ")
    lower = words.lower()
    if "<|" in text or not is_normalized("NFC", lower):
        return [word if "<|" in word or not is_normalized("NFC", word.lower()) else word.lower() for word in words.split(" ")]
    return lower.split(" ")


def _encode(texts: list[list[str]], model: Tokenizer, known: dict[str, bytes]) -> Iterator[bytes]:
    """The ids of each text, given as words; ``known`` remembers the ids of words between calls."""
    words = set().union(*texts)
    new = words.difference(known)
    if not known or len(known) + len(new) > KNOWN_WORDS:
        known.clear()
        known.update({mark: _pack_ids(model.encode(mark, add_special_tokens=False).ids) for mark in ("", *MARKS)})
        new = words.difference(known)
    marked = [word for word in new if word[-1] in MARKS and word[:-1].isalpha()]
    letters = {word for word in new if word.isalpha() and word == word.lower()} | {word[:-1] for word in marked if word[:-1] not in known}
    if letters:
        bpe, bytes_as_letters = model.model, ByteLevel(add_prefix_space=False, use_regex=False)
        for word, spelled in zip(letters, bytes_as_letters.pre_tokenize_str(" ".join(letters))[0][0].split("\u0120")):
            known[word] = _pack_ids([token.id for token in bpe.tokenize(spelled)])
    for word in marked:
        known[word] = known[word[:-1]] + known[word[-1]]
    whole = [word for word in new if word not in known]
    for word, found in zip(whole, model.encode_batch_fast(whole, add_special_tokens=False)):
        known[word] = _pack_ids(found.ids)
    for text in texts:
        yield b"".join(map(known.__getitem__, text))


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, with no gap from the start of its sequence.

    ``length`` (1 to ``window``) is the only column that is read; the others are
    carried along, and earlier columns of the two new names are replaced. Equal
    rows keep separate places. No pieces give no rows.
    """
    folder = work_dir(pieces.sparkSession, "packing")
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    sized = F.ceil(F.col("length") / GRAIN).cast("int")
    rows = pieces.select(F.struct(*kept).alias("row"), sized.alias("size_class"), F.monotonically_increasing_id().alias("number"))
    rows, runs = in_order(materialize(rows, f"{folder}/pieces"), "size_class", ["number"], folder)
    histogram = np.zeros(window // GRAIN + 1, np.int64)
    for row in runs.select("size_class", "size").distinct().collect():
        histogram[row["size_class"]] = row["size"]

    places = rows.sparkSession.createDataFrame(_places(plan_sequences(histogram)), "of int, first bigint, until bigint, each int, sequence bigint, position int")
    here = (F.col("size_class") == F.col("of")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("until"))
    ahead = F.col("place") - F.col("first")
    placed = rows.join(F.broadcast(places), here).select(
        "row",
        (F.col("sequence") + F.call_function("div", ahead, F.col("each").cast("bigint"))).alias("sequence_id"),
        (F.col("position") + ahead % F.col("each")).alias("part"),
    )
    before = Window.partitionBy("sequence_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("row.length").over(before), F.lit(0)).cast("bigint")
    return placed.select("row.*", "sequence_id", offset.alias("offset"))


def plan_sequences(histogram: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Sequences that use up ``histogram`` (pieces of each size class): how many of each class, and how often."""
    full = len(histogram) - 1
    left = histogram.copy()
    fills = _fills(np.flatnonzero(left), full)
    plan = []
    if len(fills):
        columns = np.zeros((full + 1, len(fills)))
        for part in fills.T:
            np.add.at(columns, (part, np.arange(len(fills))), part > 0)
        for fill, times in zip(fills, non_negative_least_squares(columns, left / left.max()) * left.max()):
            parts = {int(size): int((fill == size).sum()) for size in fill if size}
            times = min(int(times + 1e-6), *(int(left[size]) // n for size, n in parts.items()))
            if times > 0:
                plan.append((parts, times))
                for size, n in parts.items():
                    left[size] -= n * times
    while left.any():
        room, parts = full, {}
        for size in np.flatnonzero(left)[::-1]:
            if n := min(room // int(size), int(left[size])):
                parts[int(size)] = n
                room -= n * int(size)
        times = min(int(left[size]) // n for size, n in parts.items())
        plan.append((parts, times))
        for size, n in parts.items():
            left[size] -= n * times
    return plan


def _fills(sizes: np.ndarray, full: int) -> np.ndarray:
    """All combinations of one to three of the ``sizes`` that add up to ``full``, padded with zeros."""
    a, b = np.meshgrid(np.r_[0, sizes], np.r_[0, sizes], indexing="ij")
    c = full - a - b
    real = (a <= b) & (b <= c) & np.isin(c, sizes)
    return np.stack([a[real], b[real], c[real]], axis=1)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest ``|columns x - target|``, by Lawson and Hanson's active sets."""
    x, active = np.zeros(columns.shape[1]), np.zeros(columns.shape[1], bool)
    for _ in range(3 * len(target)):
        slope = columns.T @ (target - columns @ x)
        slope[active] = -np.inf
        if active.all() or slope.max() < 1e-9:
            break
        active[slope.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(columns[:, active], target, rcond=None)[0]
            if solved[active].min() > 0:
                break
            low = active & (solved <= 0)
            step = (x[low] / np.maximum(x[low] - solved[low], 1e-300)).min()
            x += step * (solved - x)
            active &= x > 1e-12
        x = solved
    return x


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each class of each planned sequence: the numbers of the pieces it takes and the first sequence and part."""
    places, used, sequence = [], {}, 0
    for parts, times in plan:
        part = 0
        for size, n in parts.items():
            first = used.get(size, 0)
            used[size] = first + n * times
            places.append((size, first, used[size], n, sequence, part))
            part += n
        sequence += times
    return places
