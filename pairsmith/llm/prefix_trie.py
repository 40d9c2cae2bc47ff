"""A trie of the turns that conversations share, with totals over every subtree.

Each conversation becomes the row of its turns' digests. Sorted by them,
the conversations that share a prefix are neighbours, so the trie is cut into
shards by cutting the sorted rows, however many conversations start alike. A
shard lists its nodes, sorts them by reverse level order (Spark's external
sort) and passes totals from children to parents through a priority queue that
spills to disk: time-forward processing. Only nodes on a shard's first or last
path can go on in another shard. Those few are joined by a last pass of the
same kind across the shards' roots.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import md5, sha256
from heapq import heappop, heappush, heapreplace
from itertools import groupby, islice
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.session import materialize, work_dir

DIGEST_BYTES = 16
SHARD_CONVERSATIONS = 200_000
#: Messages that a priority queue holds in memory before it writes them to disk.
QUEUE_MESSAGES = 100_000
BATCH_ROWS = 10_000

#: A node, or what one shard knows of it: ``least`` is its smallest member, ``ends`` are the ids of those that end there,
#: from ``ended`` on. ``saved`` leaves the node's own turn out until all its members are known.
NODE = "depth bigint, node binary, parent binary, open boolean, chars bigint, least bigint, ended bigint, members bigint, ends string, n_children bigint, n_leaves bigint, saved bigint"
#: Of a finished node, ``ends`` is the digest of the ids.
SUMMED = NODE + ", parent_least bigint"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``.
    Turns are ordered by ``turn``, nulls first, then by what they say; a null
    role or text counts as empty, and repeated rows are turns of their own. Rows
    with a null ``conv_id`` are left out. ``conversations`` may name conversations
    (``conv_id``) that have no turn. Other columns are ignored; without
    conversations there are no rows.

    A node is named by its smallest member and its depth. Returns ``conv_id``,
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_chars`` (characters
    of all turns in the subtree that needn't be stored again) and
    ``ends_sha256`` (of the ids of the members that end here, ascending and
    joined by commas). One conversation's digests (16 bytes a turn) are held by
    one task; its texts are not.
    """
    folder = work_dir(turns.sparkSession, "trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", said.alias("said"), F.char_length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    paths = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join("turns.said", "")).alias("path")
    paths = materialize(paths.select(F.col("conv_id").cast("bigint"), path, F.col("turns.chars").alias("chars")), f"{folder}/paths")

    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), paths.count() // SHARD_CONVERSATIONS + 1)
    sharded = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    order = [F.col("depth").desc(), F.col("node"), F.col("ended")]
    listed = sharded.mapInArrow(_list_nodes, NODE).sortWithinPartitions(*order)
    found = materialize(listed.mapInArrow(_sum_up_shard, SUMMED), f"{folder}/shards")
    edge = found.filter("open").drop("parent_least").repartition(1).sortWithinPartitions(*order)
    joined = materialize(edge.mapInArrow(_sum_up_all, SUMMED), f"{folder}/joined")

    parents = joined.select(F.col("node").alias("parent"), F.col("least").alias("found"))
    closed = found.filter("not open").join(parents, "parent", "left").withColumn("parent_least", F.coalesce("parent_least", "found"))
    return closed.select(joined.columns).union(joined).select(
        F.col("least").alias("conv_id"), "depth", F.col("parent_least").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        "n_children", "n_leaves", F.col("saved").alias("saved_chars"), F.col("ends").alias("ends_sha256"),
    )


def _list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations; those on the first and the last path are open."""
    path, last, out = [], b"", []  # path: the nodes of the last conversation, from the root on
    for batch in batches:
        for conv_id, said, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "chars"))):
            is_first = not path
            if is_first:
                path.append([0, b"", None, True, 0, None, None, 0, [], 0, 0, 0])
            turns = [said[i : i + DIGEST_BYTES] for i in range(0, len(said), DIGEST_BYTES)]
            shared = 0
            while shared < min(len(path) - 1, len(turns)) and last[shared] == turns[shared]:
                shared += 1
            while len(path) > shared + 1:
                out.append(path.pop())
            for depth in range(shared, len(turns)):
                above = path[-1][1]
                path.append([depth + 1, md5(above + turns[depth]).digest(), above, is_first, chars[depth], None, None, 0, [], 0, 0, 0])
            end = path[-1]
            if not end[7]:
                end[5] = end[6] = conv_id
            end[7] += 1
            end[8].append(str(conv_id))
            last = turns
            if len(out) >= BATCH_ROWS:
                yield _node_batch(out)
                out = []
    for node in path:
        node[3] = True
    yield _node_batch(out + path)


def _node_batch(nodes: list[list]) -> pa.RecordBatch:
    for node in nodes:
        node[8] = ",".join(node[8])
    return _batch(nodes, NODE)


def _batch(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


class SpillingQueue:
    """A priority queue that keeps its smallest entries at hand and sorted runs of the others on disk.

    Entries are tuples that differ in their first items. The files belong to the task and go with it.
    """

    def __init__(self, room: int | None = None):
        self.room, self.heap, self.runs = room or QUEUE_MESSAGES, [], []

    def push(self, entry: tuple) -> None:
        heappush(self.heap, entry)
        if len(self.heap) > self.room:
            run = TemporaryFile()
            for spilled in sorted(self.heap):
                pickle.dump(spilled, run)
            run.seek(0)
            self.heap = []
            heappush(self.runs, (pickle.load(run), len(self.runs), run))

    def first(self) -> tuple | None:
        """The smallest entry, which stays in the queue."""
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        if not self.runs or self.heap and self.heap[0] < self.runs[0][0]:
            return heappop(self.heap)
        entry, number, run = self.runs[0]
        try:
            heapreplace(self.runs, (pickle.load(run), number, run))
        except EOFError:
            heappop(self.runs)
            run.close()
        return entry


def _sum_up_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches(_sum_up(batches, whole=False))


def _sum_up_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _in_batches(_sum_up(batches, whole=True))


def _in_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_ROWS)):
        yield _batch(some, SUMMED)


def _sum_up(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[tuple]:
    """Pass totals from children to parents, deepest level first.

    A message to a parent carries the child's finished row, which only lacks the
    parent's smallest member. Messages to one parent come smallest member
    first, so that it is known before the others are read. Open nodes are
    returned as they stand unless the ``whole`` of them is here: then the parts
    of each are added up.
    """
    queue = SpillingQueue()
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (depth, node), parts in groupby(rows, lambda row: row[:2]):
        members = children = leaves = saved = 0
        least, listed, digest = None, False, sha256()
        for _, _, parent, is_open, chars, smallest, ended, held, ends, n, below, spared in parts:
            members, children, leaves, saved = members + held, children + n, leaves + below, saved + spared
            least = _smaller(least, smallest)
            if ends:
                digest.update((b"," if listed else b"") + ends.encode())
                listed = True
        message = queue.first()
        if message and message[:2] == (-depth, node):
            least = _smaller(least, message[2])
        finished = whole or not is_open
        while (message := queue.first()) and message[:2] == (-depth, node):
            child = queue.pop()[4]
            members, children, leaves, saved = members + child[7], children + 1, leaves + child[10], saved + child[11]
            yield (*child, least if finished else None)
        if not finished:
            yield depth, node, parent, True, chars, least, ended, members, ends, children, leaves, saved, None
            continue
        row = depth, node, parent, False, chars, least, ended, members, digest.hexdigest(), children, leaves or 1, saved + (members - 1) * chars
        if depth:
            queue.push((1 - depth, parent, least, node, row))
        else:
            yield (*row, None)


def _smaller(a: int | None, b: int | None) -> int | None:
    return min((x for x in (a, b) if x is not None), default=None)
