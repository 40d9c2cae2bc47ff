"""A Merkle manifest of a dataset, and a proof for every record against its one root.

Each group of records (a source, say) is a tree of hashes, three nodes to a
parent; the groups' roots are the leaves of one more tree. Trees are grown part
by part: a part of consecutive leaves makes all nodes that lie inside it and
stores only those whose parent needs another part's nodes, and the few that are
left are joined in two more rounds.

Proofs come from one multiproof per part. The siblings that a part's leaves
need but can't derive themselves are at most four a level, whatever the number
of leaves. Their coordinates are worked out first, their hashes are fetched once
by a join, and the part then derives the interiors that its leaves share and
expands every leaf's own proof from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.ordering import in_order
from pairsmith.session import materialize, work_dir

ARITY = 3
#: Subtrees of so many levels are joined first, then the rest.
JOINED_LEVELS = (16, 39)

NODE = "tree string, size bigint, level int, place bigint, digest string, open boolean"
PATH = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record in hex digits: each column's UTF-8 length, a colon and its value, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings(path: Column | str) -> Column:
    """All digests of a proof in one string, from the leaf's siblings to the root's children."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def prove(records: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``records`` with ``subroot`` (their group's root), ``root`` and ``path``, each record's proof.

    ``leaf`` holds each record's digest in hex digits. Leaves are sorted by
    ``order`` in each ``group`` and groups by name, nulls first in both; records
    equal in both are sorted by digest, so repeated records are leaves of their
    own. ``path`` has one element a level, with the digests ``before`` and
    ``after`` the node among its siblings. A null ``leaf`` counts as an empty
    string. Other columns are carried along, so pass only small ones; earlier
    columns of the three new names are replaced. No records give no rows.
    """
    folder = work_dir(records.sparkSession, "merkle")
    kept = F.struct(*[c for c in records.columns if c not in ("subroot", "root", "path")])
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(kept.alias("row"), name.alias("tree"), F.col(order).alias("key"), F.coalesce(leaf, F.lit("")).alias("digest"))
    trees = _Trees(materialize(leaves, f"{folder}/leaves"), f"{folder}/groups")
    subroots = trees.roots().select(F.struct("tree", "digest").alias("row"), F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    top = _Trees(materialize(subroots, f"{folder}/subroots"), f"{folder}/top")
    root = top.roots().select(F.lit("").alias("tree"), F.array().cast(PATH).alias("above"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = top.paths(root).select("row.tree", F.col("path").alias("above"), F.col("row.digest").alias("subroot"), "root")
    return trees.paths(materialize(above, f"{folder}/above")).select("row.*", "subroot", "root", "path")


class _Trees:
    """The trees over ``leaves`` (``row``, ``tree``, ``key``, ``digest``) and those of their nodes that proofs may need."""

    def __init__(self, leaves: DataFrame, folder: str):
        self.leaves, self.runs = in_order(leaves, "tree", ["key", "digest"], folder)
        sized = self.leaves.join(self.runs.select("part", "tree", "size"), ["part", "tree"])
        found = sized.select("part", "tree", "size", F.lit(0).alias("level"), "place", "digest").groupBy("part").applyInArrow(_grow_part, NODE)
        self.nodes, done = materialize(found, f"{folder}/nodes"), 0
        for levels in JOINED_LEVELS:
            first_leaf = F.col("place") * F.pow(F.lit(float(ARITY)), "level")
            subtree = F.floor(first_leaf / float(ARITY**levels)).alias("subtree")
            joined = self.nodes.filter(F.col("open") & (F.col("level") >= done)).groupBy("tree", subtree).applyInArrow(_join_parts, NODE)
            self.nodes, done = self.nodes.union(materialize(joined, f"{folder}/nodes-{levels}")), levels

    def roots(self) -> DataFrame:
        """``tree`` and ``digest`` of each tree's root."""
        return self.nodes.filter(F.col("size") == 1).select("tree", "digest")

    def paths(self, above: DataFrame) -> DataFrame:
        """``row``, ``path``, ``subroot`` and ``root`` of each leaf; ``above`` has what each tree's root still needs."""
        wanted = self.runs.mapInArrow(_missing, "part bigint, tree string, level int, place bigint")
        near = wanted.join(self.nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
        near = near.select("part", "tree", "level", "place", "digest", F.lit(None).cast(PATH).alias("above"), F.lit(None).cast("string").alias("root"), F.lit(None).cast("bigint").alias("size"))
        tops = self.runs.join(above, "tree").select("part", "tree", F.lit(-1).alias("level"), F.col("first").alias("place"), F.col("subroot").alias("digest"), "above", "root", "size")
        row = self.leaves.schema["row"].dataType.simpleString()
        both = self.leaves.groupBy("part").cogroup(near.union(tops).groupBy("part"))
        return both.applyInArrow(_expand, f"row {row}, path {PATH}, subroot string, root string")


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _parents(size: int) -> int:
    return -(-size // ARITY)


def _grow(rows: pa.Table, joining: bool) -> pa.Table:
    """Make every node whose children are all here, and return those that lie at the edge, or all new ones if ``joining``."""
    trees: dict[str, dict] = {}
    for tree, size, level, place, digest in zip(*(rows[c].to_pylist() for c in ("tree", "size", "level", "place", "digest"))):
        trees.setdefault(tree, {}).setdefault((level, size), {})[place] = digest
    out = []
    for tree, layers in trees.items():
        given = {(level, place) for (level, _), nodes in layers.items() for place in nodes} if joining else ()
        level, size = min(layers)
        while True:
            nodes, above = layers.get((level, size), {}), layers.get((level + 1, _parents(size)), {})
            made = set()
            for parent in {place // ARITY for place in nodes} if size > 1 else ():
                children = [nodes.get(i) for i in range(parent * ARITY, min(parent * ARITY + ARITY, size))]
                if None not in children:
                    above[parent] = _digest(children)
                    made.add(parent)
            for place, digest in nodes.items():
                is_open = size > 1 and place // ARITY not in made
                if (level, place) not in given if joining else is_open or size == 1:
                    out.append((tree, size, level, place, digest, is_open))
            if size == 1 or not above and level >= max(layers)[0]:
                break
            level, size = level + 1, _parents(size)
            layers[level, size] = above
    names = ["tree", "size", "level", "place", "digest", "open"]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.bool_()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names)


def _grow_part(rows: pa.Table) -> pa.Table:
    return _grow(rows, joining=False)


def _join_parts(rows: pa.Table) -> pa.Table:
    return _grow(rows, joining=True)


def _levels(first: int, until: int, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For each level below the root: the nodes ``first`` to ``until`` over a run of leaves, and where their families begin and end."""
    level = 0
    while size > 1:
        low, high = first // ARITY * ARITY, min(_parents(until) * ARITY, size)
        yield level, first, until, low, high
        level, first, until, size = level + 1, low // ARITY, _parents(high), _parents(size)


def _missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The coordinates of all siblings that the leaves of a run need and can't derive."""
    for batch in batches:
        out = [
            (run["part"], run["tree"], level, place)
            for run in batch.to_pylist()
            for level, first, until, low, high in _levels(run["first"], run["until"], run["size"])
            for place in chain(range(low, first), range(until, high))
        ]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)], ["part", "tree", "level", "place"])


def _expand(leaves: pa.Table, near: pa.Table) -> pa.Table:
    """Every leaf's proof, from the leaves of one part and the nodes fetched for it."""
    fetched, tops = {}, {}
    for node in near.to_pylist():
        if node["level"] < 0:
            tops[node["tree"]] = node
        else:
            fetched[node["tree"], node["level"], node["place"]] = node["digest"]
    leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
    before, after, ends, subroots, roots = [], [], [0], [], []
    for tree, run in groupby(zip(leaves["tree"].to_pylist(), leaves["digest"].to_pylist()), lambda leaf: leaf[0]):
        top, nodes, families = tops[tree], [digest for _, digest in run], []
        n = len(nodes)
        for level, first, until, low, high in _levels(top["place"], top["place"] + n, top["size"]):
            nodes = [fetched[tree, level, i] for i in range(low, first)] + nodes + [fetched[tree, level, i] for i in range(until, high)]
            families.append((first - low, until - low, nodes))
            nodes = [_digest(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
        paths = [tuple((step["before"], step["after"]) for step in top["above"])]
        for first, until, nodes in reversed(families):
            below = []
            for i in range(first, until):
                family = i // ARITY * ARITY
                step = "".join(nodes[family:i]), "".join(nodes[i + 1 : family + ARITY])
                below.append((step, *paths[i // ARITY]))
            paths = below
        for path in paths:
            before += [step[0] for step in path]
            after += [step[1] for step in path]
            ends.append(len(before))
        subroots += [top["digest"]] * n
        roots += [top["root"]] * n
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    path = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
    return pa.table([leaves["row"], path, pa.array(subroots, pa.string()), pa.array(roots, pa.string())], ["row", "path", "subroot", "root"])
