"""Near-duplicate documents by SimHash fingerprints, compared at the anchor points of a covering code.

A fingerprint has 64 bits. The codewords of the perfect Hamming code of length
31 are the anchors: every 31-bit word lies within one bit of exactly one of
them. Two fingerprints that differ in at most ``distance`` bits differ in at
most ``distance // 2`` bits in one of their two 31-bit blocks. If each is
replicated to every anchor within 1 + ``distance // 2`` bits of its blocks,
the two meet at the anchor that covers either of them, so comparing the
fingerprints of each anchor misses no pair. At three bits this makes at most
32 small rows for each distinct fingerprint.

Short texts have fingerprints with few ones, which crowd around some anchors.
A crowded anchor is split: with the bits dealt out to more parts than may
differ, near fingerprints are equal in all but ``distance`` parts, so they still
meet among those that share the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.components import connected_components
from pairsmith.session import materialize, work_dir

SEED = 42
BLOCK = 31
SHINGLES_AT_ONCE = 1 << 16
#: The most fingerprints that are compared with each other; larger groups are split.
CROWD = 1 << 14


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns ``id_col``, ``fingerprint`` (bigint holding the 64 bits) and
    ``component_id``, the smallest id in the document's group, for every input
    row. Other input columns are not read. A null or wordless text has
    fingerprint zero and is grouped like any other; a row with a null id gets
    its group's smallest id, or null if the group has none.
    """
    folder = work_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, id_col, text_col, words), f"{folder}/fingerprints")
    first = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), f"{folder}/distinct")
    roots = connected_components(near_pairs(first.select("fingerprint"), distance))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = materialize(rooted, f"{folder}/rooted")
    smallest = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), f"{folder}/groups")
    groups = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"), f"{folder}/members")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest id left of each group, all columns kept.

    Rows that share an id count as one document and stay or go together. Rows
    with a null id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, id_col, text_col, words, distance)
    gone = groups.filter(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    gone = materialize(gone, work_dir(docs.sparkSession, "simhash-copies"))
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_fingerprint_batches, words=words), f"id {id_type}, fingerprint bigint")


def fingerprint(text: bytes | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; ASCII letters count without case."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = found[start : start + SHINGLES_AT_ONCE + words - 1]
        shingles = zip(*(part[i:] for i in range(words))) if len(found) >= words else [found]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])


def near_pairs(distinct: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``distance`` bits of each other into one component.

    Within an anchor, a group of near fingerprints gets a chain of links
    rather than all of its pairs, so the rows grow with the fingerprints.
    Groups of more than ``crowd`` fingerprints are split until none is left.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be 0 to 5 bits")
    folder = work_dir(distinct.sparkSession, "simhash-links")
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = distinct.mapInArrow(partial(_anchor_batches, radius=1 + distance // 2), "anchor bigint, fingerprint bigint")
    links = None
    for parts in count(distance + 2, 2):
        met = met.repartition(partitions, "anchor").sortWithinPartitions("anchor")
        compare = partial(_compare_batches, distance=distance, crowd=crowd)
        found = materialize(met.mapInArrow(compare, "a bigint, b bigint, crowded bigint"), f"{folder}/{parts}")
        near = found.filter("crowded IS NULL").select("a", "b")
        links = near if links is None else links.union(near)
        crowded = found.filter("crowded IS NOT NULL")
        if crowded.isEmpty():
            return links
        masks = F.array(*map(F.lit, _shared_bits(parts, distance)))
        keys = F.transform(masks, lambda mask: F.xxhash64("crowded", mask, F.col("a").bitwiseAND(mask)))
        met = crowded.select(F.explode(keys).alias("anchor"), F.col("a").alias("fingerprint"))


def _shared_bits(parts: int, distance: int) -> list[int]:
    """Masks of the bits left when any ``distance`` of the parts are taken away; the parts take turns at the bits."""
    dealt = [sum(1 << bit for bit in range(part, 64, parts)) for part in range(parts)]
    masks = [sum(chosen) for chosen in combinations(dealt, parts - distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _anchor_table(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the bit changes of weight up to ``radius`` that lead to a codeword, and their number."""
    changes: list[list[int]] = [[] for _ in range(BLOCK + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(1, BLOCK + 1), weight):
            syndrome = 0
            for place in places:
                syndrome ^= place
            changes[syndrome].append(sum(1 << (place - 1) for place in places))
    table = np.zeros((BLOCK + 1, max(map(len, changes))), np.int64)
    for row, found in zip(table, changes):
        row[: len(found)] = found
    return table, np.array([len(found) for found in changes])


def anchors(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within ``radius`` bits of each fingerprint's blocks, and the fingerprint's position."""
    table, sizes = _anchor_table(radius)
    found, owners = [], []
    for block in range(2):
        word = (prints >> (BLOCK * block)) & ((1 << BLOCK) - 1)
        syndrome = np.zeros(len(word), np.int64)
        for bit in range(5):
            mask = sum(1 << (place - 1) for place in range(1, BLOCK + 1) if place >> bit & 1)
            syndrome |= (np.bitwise_count(word & mask).astype(np.int64) & 1) << bit
        real = np.arange(table.shape[1]) < sizes[syndrome][:, None]
        found.append((word[:, None] ^ table[syndrome])[real] | block << BLOCK)
        owners.append(np.nonzero(real)[0])
    return np.concatenate(found), np.concatenate(owners)


def _anchor_batches(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        found, owners = anchors(prints, radius)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(prints[owners])], ["anchor", "fingerprint"])


def _compare_batches(batches: Iterator[pa.RecordBatch], distance: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor; an anchor's rows are adjacent but may span batches.

    The rows of a crowded anchor are handed on as they come, in ``a``, with the anchor in ``crowded``.
    """
    keys, prints, open_crowd = np.empty(0, np.int64), np.empty(0, np.int64), []
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if len(keys):
            done, last = np.searchsorted(keys, keys[-1]), [keys[-1]]
            goes_on = len(keys) - done > crowd or last == open_crowd
            if goes_on:
                done = len(keys)
            yield _links(keys[:done], prints[:done], distance, crowd, open_crowd)
            keys, prints, open_crowd = keys[done:], prints[done:], last if goes_on else []
    yield _links(keys, prints, distance, crowd, open_crowd)


def _links(keys: np.ndarray, prints: np.ndarray, distance: int, crowd: int, open_crowd: list[int]) -> pa.RecordBatch:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    crowded = (sizes > crowd) | np.isin(keys[starts], open_crowd)
    handed_on = np.repeat(crowded, sizes)
    pairs = starts[(sizes == 2) & ~crowded]
    near = pairs[_differing(prints[pairs], prints[pairs + 1]) <= distance]
    a, b = [prints[near]], [prints[near + 1]]
    several = (sizes > 2) & ~crowded
    for start, size in zip(starts[several], sizes[several]):
        for chain in _near_groups(prints[start : start + size], distance):
            a.append(chain[:-1])
            b.append(chain[1:])
    links, rest = sum(map(len, a)), int(handed_on.sum())
    columns = [
        pa.array(np.concatenate([*a, prints[handed_on]])),
        pa.concat_arrays([pa.array(np.concatenate(b)), pa.nulls(rest, pa.int64())]),
        pa.concat_arrays([pa.nulls(links, pa.int64()), pa.array(keys[handed_on])]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "crowded"])


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits two fingerprints differ; signed numbers would be counted by their absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _near_groups(rest: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Split fingerprints into groups linked by steps of at most ``distance`` bits; lone ones are left out."""
    while len(rest) > 1:
        group, rest, reached = [rest[:1]], rest[1:], 0
        waiting = [group[0]]
        while waiting and len(rest):
            for one in waiting.pop():
                near = _differing(rest, one) <= distance
                if near.any():
                    group.append(rest[near])
                    waiting.append(rest[near])
                    rest = rest[~near]
                    reached += 1
        if reached:
            yield np.concatenate(group)
