"""Merkle manifests: a hash tree over the rows of a dataset, with a proof for every row.

The rows of each tree are ordered and cut into aligned blocks, each of which hashes its
own subtree.  The blocks then learn the rest of their proofs by a butterfly exchange: in
every round, groups of as many blocks as a node has children swap the roots of what they
know so far, and each of them computes the common parent.  After as many rounds as the
tree has levels above the blocks, every block holds the root and the siblings on its way
there, so nothing has to be passed down again.

Digests are SHA-256 in lower-case hexadecimal; a node is the digest of its children's
digests joined as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlog.llm.joins import broadcast_if_short
from airlog.llm.storage import stored

#: Levels of the subtree that one block hashes; a block has ``fanout ** BLOCK_LEVELS`` rows.
BLOCK_LEVELS = 12


def row_digest(*columns: str | Column) -> Column:
    """A digest of some columns: each value as text with its length in bytes before it, or ``-`` for NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _height(leaves: int, fanout: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while leaves > 1:
        leaves, height = ceil(leaves / fanout), height + 1
    return height


def _levels(digests: list[str], height: int, fanout: int) -> list[list[str]]:
    """The nodes of a block level by level; the last one holds its root."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def _numbered(leaves: DataFrame, fanout: int) -> DataFrame:
    """Add each leaf's ``block`` in its tree, its ``place`` there and the ``size`` of the tree, without a task per tree."""
    order = ["tree", "position", "digest"]
    parts = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "manifest-order")
    runs = parts.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("run"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("run").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("run").over(tree).alias("size"))
    place = F.col("at") + F.col("shift")
    rows = fanout ** BLOCK_LEVELS
    return parts.join(broadcast_if_short(runs), ["tree", "part"]).select(
        *leaves.columns, "size", F.floor(place / rows).alias("block"), (place % rows).alias("place"))


def _block_roots(leaves: DataFrame, fanout: int) -> DataFrame:
    """One row per block with the root of its subtree."""

    def hash_block(table: pa.Table) -> pa.Table:
        digests = table.sort_by("place")["digest"].to_pylist()
        size = table["size"][0].as_py()
        height = _height(size, fanout)
        root = _levels(digests, min(height, BLOCK_LEVELS), fanout)[-1][0]
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "blocks": [-(-size // fanout ** BLOCK_LEVELS)],
                         "rounds": [max(0, height - BLOCK_LEVELS)], "root": [root]})

    return leaves.select("tree", "block", "place", "size", "digest").groupBy("tree", "block").applyInArrow(
        hash_block, "tree string, block long, blocks long, rounds long, root string")


def _exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """Blocks with the ``root`` of their tree and their ``proof`` above the block.

    The blocks of a tree are filled up with empty ones to a power of ``fanout``, so that
    every block has its partners in every round.  An empty block soon knows the roots of
    its neighbours, and passes them on.
    """
    rounds = blocks.agg(F.max("rounds")).first()[0] or 0
    numbers = F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda k: F.col("first") + k * F.col("blocks"))
    known = blocks.withColumnRenamed("block", "first").withColumn("block", F.explode(numbers)).where(
        (F.col("block") == F.col("first")) | (F.col("block") < F.pow(F.lit(fanout), "rounds"))).select(
        "tree", "block", "blocks", "rounds", F.when(F.col("block") == F.col("first"), F.col("root")).alias("root"),
        F.array().cast("array<array<string>>").alias("proof"))
    for level in range(rounds):
        step = fanout ** level
        digit = F.floor(F.col("block") / step) % fanout
        swaps = F.col("rounds") > level
        group = F.when(swaps, F.col("block") - digit * step).otherwise(F.col("block"))
        # Roots of empty blocks are NULL and left out; they stand at the end of a group.
        partners = Window.partitionBy("tree", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        known = known.withColumns({"group": group, "digit": digit}).withColumn("run", F.collect_list("root").over(partners))
        others = F.transform("run", lambda node, i: F.when(i != F.col("digit"), node))
        parent = F.when(F.size("run") > 0, F.sha2(F.array_join("run", ""), 256))
        known = known.select("tree", "block", "blocks", "rounds", F.when(swaps, parent).otherwise(F.col("root")).alias("root"),
                             F.when(swaps, F.concat("proof", F.array(others))).otherwise(F.col("proof")).alias("proof"))
    return known.where("block < blocks").select("tree", "block", "root", "proof")


def _proven(leaves: DataFrame, blocks: DataFrame, fanout: int) -> DataFrame:
    """The leaves' ``row`` with the tree's ``root``, the ``top`` root and the whole ``proof``."""
    row_type = leaves.select("row").schema["row"].dataType.simpleString()

    def prove(below: pa.Table, above: pa.Table) -> pa.Table:
        below = below.sort_by("place")
        height = min(BLOCK_LEVELS, _height(below["size"][0].as_py(), fanout)) if len(below) else 0
        levels = _levels(below["digest"].to_pylist(), height, fanout)
        upper = above["proof"][0].as_py()
        proofs = []
        for leaf in range(len(below)):
            proof, at = [], leaf
            for nodes in levels[:-1]:
                start = at // fanout * fanout
                run = nodes[start:start + fanout]
                run[at - start] = None
                proof.append(run)
                at //= fanout
            proofs.append(proof + upper)
        rows = below.num_rows
        return pa.table({"row": below["row"], "root": above["root"].to_pylist() * rows, "top": above["top"].to_pylist() * rows,
                         "proof": pa.array(proofs, pa.list_(pa.list_(pa.string())))})

    keys = ["tree", "block"]
    return leaves.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(
        prove, f"row {row_type}, root string, top string, proof array<array<string>>")


def manifest(rows: DataFrame, digest: str, tree: str, order: str, fanout: int = 2) -> DataFrame:
    """Hash ``rows`` into one tree per value of ``tree``, and the trees' roots into a common root.

    ``digest`` names the column with the rows' digests, such as :func:`row_digest` gives.
    The result has each row as the struct ``row``, so its names cannot clash, with
    ``subroot``, ``root`` and ``proof``: for every level from the row to the root, the
    nodes that share its parent, NULL in its own place.  Rows of a tree are ordered by
    ``order``, NULL first, and equal ones by their digests; the trees are ordered by
    ``tree`` as text, NULL first.  A node without neighbours still gets a parent, and a
    tree of one row has that row as its root.  An empty table gives no rows.

    Pass only columns that the result needs: all of them are shuffled.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = stored(rows.select(F.struct("*").alias("row"), name.alias("tree"), F.col(order).alias("position"), F.col(digest).alias("digest")), "manifest-leaves")
    leaves = _numbered(leaves, fanout)
    blocks = stored(_exchanged(stored(_block_roots(leaves, fanout), "manifest-blocks"), fanout), "manifest-proofs")
    # The trees are the leaves of one more tree.
    trees = _numbered(blocks.where("block = 0").select(
        F.struct("tree").alias("row"), F.lit("").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("digest")), fanout)
    top = _exchanged(stored(_block_roots(trees, fanout), "manifest-tree-blocks"), fanout).withColumn("top", F.col("root"))
    top = stored(_proven(trees, top, fanout).select("row.tree", "top", F.col("proof").alias("rest")), "manifest-trees")
    blocks = blocks.join(broadcast_if_short(top), "tree").select("tree", "block", "root", "top", F.concat("proof", "rest").alias("proof"))
    return _proven(leaves, blocks, fanout).select("row", F.col("root").alias("subroot"), F.col("top").alias("root"), "proof")


def siblings_digest(proof: str | Column) -> Column:
    """A digest of all siblings in a proof, from the row to the root and from left to right."""
    return F.sha2(F.array_join(F.flatten(proof), ""), 256)


def folded_root(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest and its proof give; it differs from the manifest's if the row has changed."""

    @F.arrow_udf("string")
    def fold(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for digests, proofs in batches:
            roots = []
            for node, proof in zip(digests.to_pylist(), proofs.to_pylist()):
                for run in proof:
                    node = sha256("".join([node if other is None else other for other in run]).encode()).hexdigest()
                roots.append(node)
            yield pa.array(roots, pa.string())

    return fold(digest, proof)
