"""Merkle proofs against a plain tree of hashes on small made-up records, odd ones included."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pairsmith.llm import merkle, ordering

SCHEMA = "doc_id bigint, source string, text string, tree string, path string, part string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def grow(leaves: list[str]) -> tuple[str, list[str]]:
    """The root over ``leaves`` and, for each, the siblings on its way there."""
    proofs, layer, owners = [""] * len(leaves), leaves, [[i] for i in range(len(leaves))]
    while len(layer) > 1:
        runs = [range(i, min(i + 3, len(layer))) for i in range(0, len(layer), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += "".join(layer[j] for j in run if j != i)
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        layer = [digest("".join(layer[i] for i in run)) for run in runs]
    return layer[0], proofs


def brute_force(rows: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        sources[source].append(((doc_id is not None, doc_id or 0), record(doc_id, source, text), doc_id))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    grown = {name: grow([leaf for _, leaf, _ in sorted(sources[name], key=lambda x: x[:2])]) for name in names}
    root, above = grow([grown[name][0] for name in names])
    return sorted(
        (str(doc_id), leaf, grown[name][0], root, proof + above[at])
        for at, name in enumerate(names)
        for (_, leaf, doc_id), proof in zip(sorted(sources[name], key=lambda x: x[:2]), grown[name][1])
    )


def rows_of(sizes: dict) -> list[tuple]:
    return [(i * 7 % 1009, source, f"{source} é\n{i}", "x", "y", "z") for source, n in sizes.items() for i in range(n)]


ODD = [(None, None, None, None, None, None), (5, "a", "same", "", "", ""), (5, "a", "same", "", "", ""), (5, "a", None, "", "", ""), (1, "", "", "", "", ""), (2, "Z\U0001f600", "t" * 50_000, "", "", "")]


@pytest.mark.parametrize("part_rows", [4, 50_000])
@pytest.mark.parametrize("rows", [rows_of({"a": 100, "b": 1, "c": 3, "d": 4, None: 28, "￮": 9}) + ODD, ODD[:1], rows_of({"one": 10})])
def test_proofs_equal_brute_force(spark, monkeypatch, rows, part_rows):
    monkeypatch.setattr(ordering, "PART_ROWS", part_rows)
    monkeypatch.setattr(merkle, "JOINED_LEVELS", (3, 39))
    records = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.record_digest("doc_id", "source", "text"))
    proved = merkle.prove(records, "source", "doc_id")
    assert proved.columns == ["doc_id", "source", "text", "tree", "part", "leaf", "subroot", "root", "path"]
    found = proved.withColumn("folded", merkle.fold("leaf", "path")).withColumn("siblings", merkle.siblings("path")).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == brute_force(rows)
    assert all(r["folded"] == r["root"] for r in found)


def test_another_leaf_gives_another_root(spark):
    records = spark.createDataFrame(rows_of({"a": 30, "b": 5}), SCHEMA).withColumn("leaf", merkle.record_digest("text"))
    wrong = merkle.prove(records, "source", "doc_id").filter(merkle.fold(F.sha2("leaf", 256), "path") == F.col("root"))
    assert wrong.count() == 0


def test_no_records_give_no_proofs(spark):
    assert merkle.prove(spark.createDataFrame([], SCHEMA + ", leaf string"), "source", "doc_id").count() == 0
