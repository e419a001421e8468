"""Removal of lines that many documents repeat, such as menus, notices and signatures.

Every line's key is hashed to 128 bits, and the documents that hold it are counted.  The
distinct hashes of lines that more than one document holds are then indexed, shard by
shard: a minimal perfect hash gives each of them its own place in an array of
fingerprints, one of document counts and one of the largest document ids.  The documents
look their lines up in those arrays; neither texts nor lines are joined or shuffled.

An index entry takes 21 bytes.  A task reads one shard after the other from the shared
folder, so its memory does not depend on the size of the index.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.llm.shared_files import create, read
from airlog.llm.storage import stored
from airlog.session import new_work_dir

BLANKS = b" \t\n\x0b\x0c\r"
#: Entries of one shard of the index.
SHARD_LINES = 1_000_000
#: Shards that a task keeps in memory.
KEPT_SHARDS = 4
#: Bytes of text whose lines are looked up together.
BLOCK_BYTES = 16_000_000
#: An odd number with irregular bits, to spread hashes.
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a missing document id, which loses to all others.
NO_ID = np.iinfo(np.int64).min


def line_digests(lines: list[bytes], min_chars: int) -> tuple[list[int], list[bytes]]:
    """The places of the lines whose key is long enough, and the 128-bit digests of their keys."""
    places, digests = [], []
    for place, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(BLANKS).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                places.append(place)
                digests.append(blake2b(key, digest_size=16).digest())
    return places, digests


def as_hashes(digests: Iterable[bytes]) -> np.ndarray:
    """Each digest as a row of two 64-bit numbers."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes[:, 1] >> np.uint64(32)).astype(np.int64) % shards


class PerfectHash:
    """A minimal perfect hash of distinct 128-bit hashes, about 4 bits for each.

    Hashes are thrown into a bit array twice their number; those that fall alone have
    their place there, and the others go on to the next, smaller array.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _slot(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = hashes[:, 0] + np.uint64(level) * hashes[:, 1]
        # All bits count, as two hashes may agree in their lowest ones at every level.
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIXER
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(hashes):
            size = -(-2 * len(hashes) // 64) * 64
            slot = cls._slot(hashes, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            bits.append(np.packbits(alone, bitorder="little"))
            hashes = hashes[~alone[slot]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate([np.zeros(0, np.uint8), *bits]).view("<u8"))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number, from 0; hashes that are not in the set get -1 or any number."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        left, start = np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            slot = self._slot(hashes[left], level, size)
            at, bit = start + slot // 64, (slot % 64).astype(np.uint64)
            word = self.words[at]
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[at] + below)[hit]
            left, start = left[~hit], start + size // 64
        return found


def shard_bytes(hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One shard: the perfect hash, and the entries in its order."""
    index = PerfectHash.of(hashes)
    order = np.argsort(index.places(hashes))
    file = io.BytesIO()
    np.savez(file, sizes=index.sizes, words=index.words, fingerprints=hashes[order, 1],
             counts=np.minimum(counts[order], 2**32 - 1).astype(np.uint32), ids=ids[order])
    return file.getvalue()


class Shard:
    """A shard that answers how many documents hold a line, and the largest id among them."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(data)) as arrays:
            self.index = PerfectHash(arrays["sizes"], arrays["words"])
            self.fingerprints, self.counts, self.ids = arrays["fingerprints"], arrays["counts"], arrays["ids"]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = self.index.places(hashes)
        known = (place >= 0) & (self.fingerprints[place] == hashes[:, 1])
        return np.where(known, self.counts[place], 1), np.where(known, self.ids[place], NO_ID)


def _shared_lines(docs: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """Hashes of the lines that at least two documents hold, with the number of those and their largest id."""

    def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [set(line_digests((text.as_py() or b"").split(b"\n"), min_chars)[1]) for text in texts]
            hashes = as_hashes(chain.from_iterable(found)).view("<i8")
            ids = np.repeat(batch.column("id").to_numpy(), [len(digests) for digests in found])
            yield pa.record_batch([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(ids)], ["h0", "h1", "id"])

    ids = F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID)))
    lines = docs.select(ids.alias("id"), F.col(text_column).alias("text")).mapInArrow(distinct_lines, "h0 long, h1 long, id long")
    return lines.groupBy("h0", "h1").agg(F.count("*").alias("documents"), F.max("id").alias("id")).where("documents > 1")


def _write_shards(lines: DataFrame, shards: int) -> list[str]:
    """Write the index below the shared work folder; the files' addresses in the order of the shards."""
    folder = new_work_dir(lines.sparkSession, "line-index")

    def write(table: pa.Table) -> pa.Table:
        hashes = np.stack([table["h0"].to_numpy(), table["h1"].to_numpy()], axis=1).view(np.uint64)
        # A repeated attempt of a task writes a file of its own; only the successful one is listed.
        address = f"{folder}/{uuid.uuid4().hex}.npz"
        with create(address) as file:
            file.write(shard_bytes(hashes, table["documents"].to_numpy(), table["id"].to_numpy()))
        return pa.table({"shard": [int(shard_of(hashes[:1], shards)[0])], "address": [address]})

    number = F.shiftrightunsigned("h1", 32) % shards
    written = stored(lines.groupBy(number.alias("shard")).applyInArrow(write, "shard long, address string"), "line-index-files")
    found = {row.shard: row.address for row in written.collect()}
    return [found.get(shard, "") for shard in range(shards)]


def without_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                         min_documents: int = 3, min_chars: int = 20) -> Column:
    """What is left of each text of ``docs`` once shared lines are dropped, as a column for ``docs``.

    The column is a struct of ``n_lines`` (before dropping), ``n_dropped`` and ``text``.
    Texts are cut at line feeds.  Lines are the same if they are equal without blanks at
    both ends and with A-Z in lower case.  A line of at least ``min_chars`` characters
    that at least ``min_documents`` rows hold stays only in the row with the largest id;
    there, all its copies stay.  Ids are integers.  Rows that share the largest id all
    keep the line; missing ids lose to all others.  A NULL or empty text is one empty line.
    """
    lines = stored(_shared_lines(docs, id_column, text_column, min_chars), "shared-lines")
    shards = max(1, -(-lines.count() // SHARD_LINES))
    addresses = _write_shards(lines, shards)

    @F.arrow_udf("struct<n_lines: long, n_dropped: long, text: string>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        loaded: dict[int, Shard] = {}

        def shard(number: int) -> Shard:
            if number not in loaded:
                if len(loaded) == KEPT_SHARDS:
                    loaded.pop(next(iter(loaded)))
                with read(addresses[number]) as file:
                    loaded[number] = Shard(file.read())
            return loaded[number]

        def kept_lines(lines: list[bytes], owners: np.ndarray) -> np.ndarray:
            kept = np.ones(len(lines), dtype=bool)
            places, digests = line_digests(lines, min_chars)
            places, hashes = np.array(places, dtype=np.int64), as_hashes(digests)
            numbers = shard_of(hashes, shards)
            # Shards that are in memory come first.
            for number in sorted(np.unique(numbers), key=lambda n: n not in loaded):
                if addresses[number]:
                    here = numbers == number
                    counts, largest = shard(number).look_up(hashes[here])
                    kept[places[here]] = (counts < min_documents) | (owners[places[here]] == largest)
            return kept

        for ids, texts in batches:
            parts = []
            ids, texts = ids.to_numpy(zero_copy_only=False), texts.cast(pa.binary()).fill_null(b"")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                block = [text.split(b"\n") for text in texts[a:b].to_pylist()]
                sizes = np.array([len(lines) for lines in block], dtype=np.int64)
                kept = kept_lines([line for lines in block for line in lines], np.repeat(ids[a:b], sizes))
                starts = np.cumsum(sizes) - sizes
                n_kept = np.add.reduceat(kept, starts, dtype=np.int64) if len(sizes) else sizes
                left = [b"\n".join(lines if n == len(lines) else [line for line, stays in zip(lines, kept[start:]) if stays])
                        for lines, n, start in zip(block, n_kept, starts)]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(sizes), pa.array(sizes - n_kept), pa.array(left, pa.binary()).cast(pa.string())],
                    ["n_lines", "n_dropped", "text"]))
            yield pa.concat_arrays(parts)

    return keep(F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID))), F.col(text_column))


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                      min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with the texts that :func:`without_shared_lines` leaves; all other columns and rows stay."""
    kept = without_shared_lines(docs, id_column, text_column, min_documents=min_documents, min_chars=min_chars)
    return docs.withColumn(text_column, kept["text"])
