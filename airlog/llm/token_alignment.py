"""Alignment of two tokenizers: which tokens of a byte-level and of a piece vocabulary stand for each other.

Texts are shuffled by their whole content, so that every distinct text is encoded and
aligned once, and what it adds to the corpus-wide counts of token pairs is weighted by its
number of copies.  The measures then go back to the ids of the documents.

Two tokens are linked where they end at the same byte.  Of two linked tokens one is a
suffix of the other, so there are at most as many pairs as the vocabularies have bytes,
whatever the size of the corpus; their counts fit into every task's memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airlog.llm.byte_pairs import BytePairs, blocks, definition_of, gather
from airlog.llm.storage import stored

ALIGNED = "text_key string, copies long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, uses array<long>"


def _ragged(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings one after the other, and their offsets."""
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every slice of a ragged array."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


class Aligner:
    """Both tokenizers, and the alignment of texts that they encode."""

    def __init__(self, definition: str, model: bytes):
        self.byte_pairs = BytePairs(definition)
        # Strings of special tokens are ordinary text here.
        self.byte_pairs.special, self.byte_pairs.split_special = {}, None
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.n_pieces = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.n_pieces)]
        self.piece_bytes = _ragged([bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                                    for i, name in enumerate(names)])
        self.numbers = max(self.byte_pairs.size, self.n_pieces)
        self.written = _ragged([f"{i}{end}".encode() for end in ",|;" for i in range(self.numbers)])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each tokenizer the ids, lengths and owners of the tokens of those texts that both keep byte for byte."""
        plain = [b" " + text.encode() for text in texts]
        ids, offsets = self.byte_pairs.encode([" " + text for text in texts])
        pieces = self.pieces.encode(texts, num_threads=1)
        piece_ids = np.fromiter(chain.from_iterable(pieces), dtype=np.int64)
        piece_offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])
        whole = np.ones(len(texts), dtype=bool)
        found = []
        for numbers, rows, table in [(ids, offsets, (self.byte_pairs.token_bytes, self.byte_pairs.token_offsets)), (piece_ids, piece_offsets, self.piece_bytes)]:
            flat, ends = gather(*table, numbers)
            data = flat.tobytes()
            whole &= [data[a:b] == text for a, b, text in zip(ends[rows[:-1]], ends[rows[1:]], plain)]
            found.append((numbers, np.diff(ends), np.repeat(np.arange(len(texts)), np.diff(rows))))
        for numbers, sizes, owners in found:
            stay = whole[owners]
            yield numbers[stay], sizes[stay], owners[stay]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Per text: tokens of both kinds, groups, the groups in writing, and its linked pairs with their number."""
        (a, a_sizes, a_owners), (b, b_sizes, b_owners) = self.encode(texts)
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        n = len(texts)
        n_a, n_b = np.bincount(a_owners, minlength=n), np.bincount(b_owners, minlength=n)
        groups = np.bincount(a_owners[a_last], minlength=n)

        # A group's byte-level tokens are written before its pieces; the last of each has another mark behind it.
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_marks, b_marks = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_marks[a_last], b_marks[b_last] = 1, 2
        order[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a_marks * self.numbers + a
        order[np.arange(len(b)) + (a_last + 1)[b_group]] = b_marks * self.numbers + b
        flat, ends = gather(*self.written, order)
        data, ends = flat.tobytes(), ends[np.append(0, np.cumsum(n_a + n_b))]
        written = [data[start:max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:])]

        space = self.byte_pairs.size * self.n_pieces
        links, uses = np.unique(a_owners[a_last] * space + a[a_last] * self.n_pieces + b[b_last], return_counts=True)
        offsets = pa.array(np.searchsorted(links, np.arange(n + 1) * space), pa.int32())
        return [pa.array(n_a), pa.array(n_b), pa.array(groups), pa.array(written, pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(links % space)), pa.ListArray.from_arrays(offsets, pa.array(uses))]


def _aligned_texts(docs: DataFrame, text_column: str, definition: str, model: bytes) -> DataFrame:
    """One row per distinct text, with its number of copies and its alignment."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for batch in batches:
            start = 0
            for texts in blocks(batch.column("text")):
                here = batch.slice(start, len(texts))
                start += len(texts)
                yield pa.record_batch([here.column("text_key"), here.column("copies"), *aligner.align(texts)],
                                      ["text_key", "copies", "n_a", "n_b", "n_groups", "groups", "pairs", "uses"])

    texts = docs.select(F.col(text_column).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select(F.sha2("text", 256).alias("text_key"), "copies", "text").mapInArrow(align, ALIGNED)


def _pair_measures(texts: DataFrame, n_pieces: int) -> Column:
    """For the columns ``pairs`` and ``uses``: links, links with the most common partner of their piece, and the sum of their counts."""
    links = texts.select("copies", F.explode(F.arrays_zip("pairs", "uses")).alias("link"))
    counts = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum(F.col("link.uses") * F.col("copies")).alias("n")).orderBy("pair").toArrow()
    pairs, numbers = counts["pair"].to_numpy(), counts["n"].to_numpy()
    highest = np.zeros(n_pieces, dtype=np.int64)
    np.maximum.at(highest, pairs % n_pieces, numbers)
    best = numbers == highest[pairs % n_pieces]

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long>")
    def measure(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for linked, uses in batches:
            offsets = np.append(0, np.cumsum(linked.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64))
            uses = uses.flatten().to_numpy()
            place = np.searchsorted(pairs, linked.flatten().to_numpy())
            yield pa.StructArray.from_arrays([pa.array(_sums(values, offsets)) for values in (uses, uses * best[place], uses * numbers[place])],
                                             ["n_links", "n_best", "count_sum"])

    return measure("pairs", "uses")


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, groups: Callable[[Column], Column] = F.col,
                 byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """For every row of ``docs``, how the tokens of a byte-level tokenizer (A) and of a piece tokenizer (B) match.

    A encodes the text behind a space, as B adds one itself; special tokens are plain
    text.  Places where tokens of both end cut the text into groups; the last tokens of a
    group are linked.  Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent one of its B token in
    all texts), ``count_sum`` (of the links' pairs in all texts), and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``.  A function passed as ``groups`` says what to keep of that
    long text, such as a digest.

    Texts that are NULL or empty, or that a tokenizer changes, have no tokens: zeros and
    an empty text.  Rows with equal ids are rows of their own.  The files default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = _aligned_texts(docs, text_column, definition_of(byte_file), model)
    kept = F.when(F.col("n_a") > 0, groups("groups")).otherwise("")
    texts = stored(found.withColumn("groups", kept), "aligned-texts")
    measures = texts.select("text_key", "copies", "n_a", "n_b", "n_groups", "groups",
                            _pair_measures(texts, SentencePieceProcessor(model_proto=model).get_piece_size()).alias("links"))
    measures = stored(measures.select("text_key", "copies", "n_a", "n_b", "n_groups", "links.*", "groups"), "alignment-measures")

    ids = stored(docs.select(F.col(id_column).alias("id"), F.when(F.col(text_column) != "", F.sha2(text_column, 256)).alias("text_key")), "alignment-ids")
    # At most one text per partition has more copies than a partition's share; those texts are joined without a shuffle.
    share = max(1, ids.count() // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    common = F.broadcast(measures.where(F.col("copies") > share))
    rare = measures.where(F.col("copies") <= share)
    joined = ids.join(common, "text_key").unionByName(
        ids.join(common.select("text_key"), "text_key", "left_anti").where("text_key IS NOT NULL").join(rare, "text_key"))
    joined = joined.unionByName(ids.where("text_key IS NULL"), allowMissingColumns=True)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return joined.select(F.col("id").alias(id_column), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("groups", F.lit("")).alias("groups"))
