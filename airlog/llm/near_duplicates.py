"""Near-duplicate texts by an LSH forest over MinHash signatures.

A text is the set of its word shingles.  Texts with equal sets form a class, and one
member stands for it.  The signatures of these representatives are sorted in several
orders, the trees of the forest; each order starts at another signature value.  In
every order, a text is compared with the neighbours that share its longest prefix: in
a crowded region that prefix is deep, in a sparse one it is short.  Each region also
has hubs, the members that most others resemble, with which all its members are
compared.  Candidates are confirmed on their full sets, and links are followed to
connected components.  Where a region still holds several components, a join on the
rarest shingles of its members finds all links between them, so that none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.llm.components import connected_components
from airlog.llm.joins import broadcast_if_short
from airlog.llm.storage import stored

SIGNATURE_VALUES = 64
VALUE_BYTES = 4
#: Chance to miss a pair at the threshold in every tree, at most.
MISS = 1e-4
#: Neighbours that follow a text in each sorted order and are compared with it.
NEIGHBOURS = 2
#: Members of a region that all others in it are compared with.
HUBS = 2
#: Texts with a common rare shingle that are joined together; more are dealt into parts.
PART_MEMBERS = 1_000
#: Bits of a shingle's hash under which it is counted to tell how rare it is.
FREQUENCY_BITS = 18
#: Signature values by which an order sorts.
ORDER_VALUES = 24
#: Shingles whose signatures are computed together; bounds the memory of a task.
BLOCK_SHINGLES = 1_000_000

SIGNATURE = "struct<n_shingles:bigint,set_digest:binary,signature:binary>"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text with fewer
    words than a shingle is one shingle; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(hashes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _signatures(sets: list[np.ndarray]) -> list[bytes]:
    """The least value of every hash function over each non-empty set."""
    factors = np.random.default_rng(7).integers(1, 2**63, SIGNATURE_VALUES, dtype=np.uint64) | np.uint64(1)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    flat = np.concatenate(sets)
    out = np.empty((len(sets), SIGNATURE_VALUES), dtype=">u4")
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(((flat * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return [row.tobytes() for row in out]


def _sketch(text: Column, words: int) -> Column:
    @F.arrow_udf(SIGNATURE)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, signatures, block = [], [], [], []

            def close() -> None:
                full = [s for s in block if len(s)]
                made = iter(_signatures(full) if full else [])
                signatures.extend(next(made) if len(s) else None for s in block)
                block.clear()

            held = 0
            for value in texts:
                found = shingle_set(value.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                block.append(found)
                held += len(found)
                if held > BLOCK_SHINGLES:
                    close()
                    held = 0
            close()
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["n_shingles", "set_digest", "signature"])

    return sketch(text)


def _shingles(text: Column, words: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [shingle_set(t.as_py(), words).view(np.int64) for t in texts]
            offsets = np.cumsum([0, *map(len, sets)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(sets) if sets else [], pa.int64()))

    return sets_of(text)


def _depth(percent: int) -> int:
    """Signature values that members of a region share: as many as keep the chance of a miss below ``MISS``."""
    return max(d for d in range(1, 9) if d == 1 or (1 - (percent / 100) ** d) ** (SIGNATURE_VALUES // d) < MISS)


def _adjacent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows of one region that follow each other within ``NEIGHBOURS`` places."""
    region, member = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        fresh = len(region)
        region = np.concatenate([region, batch.column("region").to_numpy()])
        member = np.concatenate([member, batch.column("member").to_numpy()])
        for step in range(1, NEIGHBOURS + 1):
            later = np.arange(max(fresh, step), len(region))
            later = later[region[later] == region[later - step]]
            a, b = member[later], member[later - step]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["node", "parent"])
        region, member = region[-NEIGHBOURS:], member[-NEIGHBOURS:]


def _regions(classes: DataFrame, percent: int) -> DataFrame:
    """The ``region`` of every representative in each ``tree``, with its number of ``members``, where it has company."""
    width = _depth(percent) * VALUE_BYTES
    trees = F.sequence(F.lit(0), F.lit(SIGNATURE_VALUES * VALUE_BYTES // width - 1))
    members = classes.select("member", F.posexplode(F.transform(
        trees, lambda t: F.xxhash64(t, F.substring("signature", t * width + 1, F.lit(width))))).alias("tree", "region"))
    crowded = members.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return stored(members.join(crowded, "region"), "regions")


def _candidates(classes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of representatives compared first (``node > parent``), at most a few per text and tree."""
    width = _depth(percent) * VALUE_BYTES
    likeness = members.groupBy("member").agg(F.sum("members").alias("likeness"))
    # Of equally likely hubs the smallest id comes first, as copies tend to come after their original.
    others = members.join(likeness, "member").select("region", "member", F.struct(-F.col("likeness"), "member").alias("rank"))
    spokes = []
    for _ in range(HUBS):
        hubs = others.groupBy("region").agg(F.min("rank")["member"].alias("hub"))
        others = others.join(hubs, "region").where("member != hub")
        spokes.append(others.select(F.greatest("member", "hub").alias("node"), F.least("member", "hub").alias("parent")))
        others = others.drop("hub")

    start = F.col("tree") * width
    order = F.left(F.concat(F.substring("signature", start + 1, F.lit(SIGNATURE_VALUES * VALUE_BYTES)), F.col("signature")),
                   F.lit(ORDER_VALUES * VALUE_BYTES))
    neighbours = (members.join(classes.select("member", "signature"), "member").select("region", order.alias("order"), "member")
                  .repartitionByRange("region", "order", "member").sortWithinPartitions("region", "order", "member")
                  .select("region", "member").mapInArrow(_adjacent, "node bigint, parent bigint"))
    return reduce(DataFrame.unionByName, spokes, neighbours).where("node != parent").distinct()


def _linked(common: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``common`` shingles and ``sizes`` in total are similar enough."""
    return common * (100 + percent) >= percent * sizes


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("node"), F.col("shingles").alias("a")), "node")
            .join(sets.select(F.col("id").alias("parent"), F.col("shingles").alias("b")), "parent"))
    return both.where(_linked(F.size(F.array_intersect("a", "b")), F.size("a") + F.size("b"), percent)).select("node", "parent")


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(_bucket(batch.column("shingles").flatten().to_numpy()), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "seen"])


def _rarest(sets: DataFrame, percent: int) -> Column:
    """The rarest ``shingles`` of a set, rarest first: so many that every similar set has one of them.

    Rarity is taken from counts of hash buckets, a table of fixed size.  It only has to
    order all shingles alike; how exact it is decides the speed, not the result.
    """
    seen = sets.select("shingles").mapInArrow(_count_buckets, "bucket bigint, seen bigint").groupBy("bucket").agg(F.sum("seen").alias("seen")).toArrow()
    table = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    table[seen.column("bucket").to_numpy()] = seen.column("seen").to_numpy()
    counts = sets.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("array<bigint>")
    def rarest(column: pa.Array) -> pa.Array:
        found = []
        for row in column:
            shingles = row.values.to_numpy()
            order = np.lexsort((shingles, counts.value[_bucket(shingles)]))
            found.append(shingles[order[:len(shingles) + percent * -len(shingles) // 100 + 1]] if len(shingles) else shingles)
        return pa.array(found, pa.list_(pa.int64()))

    return rarest("shingles")


def _remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between different ``groups`` that share a region, by a join on their rarest shingles.

    Two similar sets have a common shingle so early in the order of rarity that enough
    others can follow it in both.  Texts of one template share their frequent shingles,
    which come too late for that, so they only meet where their own words agree.
    """
    grouped = (members.where(F.col("members") > NEIGHBOURS + 1).select("region", "member")
               .join(groups.select(F.col("node").alias("member"), "parent"), "member", "left")
               .select("region", "member", F.coalesce("parent", "member").alias("component")))
    mixed = stored(grouped.groupBy("region").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("region"), "mixed")
    unsettled = stored(grouped.join(broadcast_if_short(mixed), "region", "left_semi").select(F.col("member").alias("id"), "component").distinct(), "unsettled")
    sets = sets.join(broadcast_if_short(unsettled), "id")
    rare = stored(sets.select("id", "component", F.size("shingles").alias("n"), _rarest(sets, percent).alias("rare")), "rare")

    entries = rare.select("id", "component", "n", F.posexplode("rare").alias("at", "shingle")).withColumn("left", F.col("n") - F.col("at"))
    early = _linked(F.col("left"), 2 * F.col("n"), percent)
    of_group = entries.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"), F.count_if(early).alias("early"))
    # Members of a shingle's largest group need no comparison with each other.
    shared = stored(of_group.groupBy("shingle").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"), F.ceil(F.sum("size") / PART_MEMBERS).alias("parts"),
        F.count(F.lit(1)).alias("groups"), F.sum("early").alias("early")).where("groups > 1 AND early > 0").select("shingle", "main", "parts"), "shared")
    meeting = entries.join(broadcast_if_short(shared), "shingle").select("shingle", "id", "component", "n", "left", "main", "parts")
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    a = meeting.where("component != main").withColumn("part", every_part).alias("a")
    b = meeting.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("b")
    enough_follow = _linked(F.least("a.left", "b.left"), F.col("a.n") + F.col("b.n"), percent)
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") == F.col("b.part"))
                   & (F.col("a.component") != F.col("b.component")) & enough_follow).select(
        F.greatest("a.id", "b.id").alias("node"), F.least("a.id", "b.id").alias("parent")).distinct()

    # What the rare shingles have in common bounds what the whole sets can have.
    def side(name: str) -> DataFrame:
        return rare.select(F.col("id").alias(name), F.struct("n", "rare", (F.col("n") - F.size("rare")).alias("rest")).alias(name + "_set"))

    x, y = F.col("node_set"), F.col("parent_set")
    most = F.size(F.array_intersect(x["rare"], y["rare"])) + F.greatest(x["rest"], y["rest"])
    likely = pairs.join(side("node"), "node").join(side("parent"), "parent").where(_linked(most, x["n"] + y["n"], percent)).select("node", "parent")
    return _confirmed(stored(likely, "candidates"), sets, percent)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts that are linked by similarity, directly or through others.

    Two texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent.  Columns: the id (an integer),
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept`` (the id
    is that smallest one).  NULL texts and texts without words are alone.  Each row of
    ``docs`` gives one row; rows that share an id count as versions of one document.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    marks = stored(rows.select("id", _sketch(F.col("text"), words).alias("s")).select("id", "s.*"), "signatures")
    classes = stored(marks.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_digest").agg(
        F.min("id").alias("member"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "classes")
    members = _regions(classes, percent)
    pairs = stored(_candidates(classes, members, percent), "candidates")

    compared = pairs.select(F.col("node").alias("id")).union(pairs.select("parent")).distinct()
    sets = stored(rows.join(broadcast_if_short(compared), "id", "left_semi").select("id", _shingles(F.col("text"), words).alias("shingles")), "shingles")
    groups = connected_components(stored(_confirmed(pairs, sets, percent), "links"))
    groups = connected_components(groups.unionByName(stored(_remaining_links(members, groups, sets, percent), "links")))
    of_class = (classes.join(groups, F.col("member") == F.col("node"), "left")
                .select("set_digest", F.coalesce("parent", "member").alias("smallest")))
    component = F.coalesce("smallest", "id")
    return marks.join(of_class, "set_digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                         words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, of which one document per group stays."""
    dropped = stored(near_duplicates(docs, id_column, text_column, words=words, percent=percent).where("NOT kept")
                     .select(F.col(id_column).alias("id")).distinct(), "dropped")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("id"))
    return rows.join(broadcast_if_short(dropped), "id", "left_anti").select("row.*")
