"""Roots and proofs equal those of a tree that is built in one piece."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airlog.llm import manifest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _digest(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings in the order of its proof."""
    found: list[list[str]] = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    nodes = leaves
    while len(nodes) > 1:
        parents, under = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for place in range(len(run)):
                for leaf in below[start + place]:
                    found[leaf] += run[:place] + run[place + 1:]
            parents.append(_hash("".join(run)))
            under.append([leaf for part in below[start:start + fanout] for leaf in part])
        nodes, below = parents, under
    return nodes[0], found


@pytest.mark.parametrize("fanout, block_levels", [(2, 12), (2, 1), (3, 1)])
def test_proofs_equal_a_whole_tree(spark: SparkSession, monkeypatch, fanout: int, block_levels: int):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rng = random.Random(2)
    sizes = {None: 1, "": 2, "de": 3, "en": 45, "zz": 17, "é": 5, "ｚ": 4}
    rows = [(lang, text) for lang, size in sizes.items() for text in [None, "", "é" * 70_000, "word", "more"][:size] + ["text"] * (size - 5)]
    rng.shuffle(rows)
    rows = [(i, lang, text) for i, (lang, text) in enumerate(rows)]
    trees: dict = {}
    for i, lang, text in rows:
        trees.setdefault(lang, []).append((i, _digest(i, lang, text)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [_tree([leaf for _, leaf in trees[lang]], fanout) for lang in order]
    root, above = _tree([subroot for subroot, _ in subtrees], fanout)
    expected = {}
    for lang, (subroot, proofs), rest in zip(order, subtrees, above):
        for (i, leaf), proof in zip(trees[lang], proofs):
            expected[i] = (leaf, subroot, root, _hash("".join(proof + rest)))

    docs = spark.createDataFrame(rows, "root int, tree string, text string").repartition(6)
    hashed = docs.select("root", "tree", manifest.row_digest("root", "tree", "text").alias("digest"),
                         manifest.row_digest("root", F.upper("tree"), "text").alias("changed"))
    proven = manifest.manifest(hashed, "digest", "tree", "root", fanout)
    found = proven.select("row.root", "row.tree", "row.digest", "subroot", F.col("root").alias("top"), manifest.siblings_digest("proof").alias("siblings"),
                          manifest.folded_root("row.digest", "proof").alias("folded"), manifest.folded_root("row.changed", "proof").alias("other")).collect()
    assert {r.root: (r.digest, r.subroot, r.top, r.siblings) for r in found} == expected and len(found) == len(rows)
    assert all(r.folded == root for r in found)
    assert all((r.other == root) == ((r.tree or "").upper() == (r.tree or "")) for r in found)


def test_repeated_rows_and_empty_tables(spark: SparkSession):
    schema = "id int, lang string, digest string"
    assert manifest.manifest(spark.createDataFrame([], schema), "digest", "lang", "id").count() == 0
    rows = spark.createDataFrame([(1, "x", _hash("a")), (1, "x", _hash("a")), (None, "x", _hash("b")), (1, "x", _hash("0"))], schema)
    found = manifest.manifest(rows, "digest", "lang", "id").collect()
    first = sorted([_hash("a"), _hash("a"), _hash("0")])
    assert len(found) == 4 and {r.root for r in found} == {_tree([_hash("b"), *first], 2)[0]}
