"""Training sequences of fixed length, packed from the tokens of whole documents.

Documents are packed in blocks by best fit decreasing: the longest comes first, and
each goes to the open sequence with the least room that still holds it.  A segment
tree over the free space finds that sequence.  Nothing is shuffled, and a task holds
one block at a time.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlog.llm.byte_pairs import WORDS, blocks, gather

SEQUENCE_TOKENS = 2048

#: The tokenizer can't take longer runs of white space at once; they are encoded in parts.
LONG_BLANK = re.compile(r"\s{5000}")

SEQUENCES = ("ids binary, positions binary, cumulative_lengths array<int>, "
             "doc_ids array<bigint>, doc_starts array<bigint>")


class FreeSpace:
    """Open sequences by their free space: a segment tree with a count per range of sizes."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, free: int, sequence: int) -> None:
        self.sequences[free].append(sequence)
        self._count(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest sequence with room for ``size`` tokens; its free space and number, or None."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        free = node - self.leaves
        self._count(free, -1)
        return free, self.sequences[free].pop()


def best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence of each piece; no sequence gets more than ``length`` tokens."""
    space, placed, count = FreeSpace(length), np.empty(len(sizes), dtype=np.int64), 0
    for piece in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece])
        found = space.take(size)
        if found is None:
            found, count = (length, count), count + 1
        free, placed[piece] = found
        if free > size:
            space.put(free - size, found[1])
    return placed


def _pieces(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents into pieces of at most ``length`` tokens: the document of each piece, and the ends after a 0."""
    sizes = np.diff(offsets)
    parts = -(-sizes // length)
    owner = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    return owner, np.append(offsets[:-1][owner] + number * length, offsets[-1])


def pack_block(doc_ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray, length: int, padding: int) -> pa.RecordBatch:
    """The sequences of one block of documents, whose tokens are a ragged array."""
    owner, cuts = _pieces(offsets, length)
    sequence = best_fit(np.diff(cuts), length)
    order = np.argsort(sequence, kind="stable")
    sequence, owner = sequence[order], owner[order]
    flat, ends = gather(tokens, cuts, order)
    sizes = np.diff(ends)
    first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1])) if len(sequence) else np.zeros(0, dtype=np.int64)
    segments = np.diff(np.append(first, len(sequence)))
    before = ends[:-1] - np.repeat(ends[first], segments)

    within = np.arange(len(flat)) - np.repeat(ends[:-1], sizes)
    cell = np.repeat(sequence * length + before, sizes) + within
    ids = np.full((len(first), length), padding, dtype="<i4")
    positions = np.zeros((len(first), length), dtype="<u2" if length <= 65_536 else "<u4")
    ids.ravel()[cell], positions.ravel()[cell] = flat, within

    bounds = pa.array(np.append(first, len(sequence)), pa.int32())
    lengths = [np.append(before[a:b], before[b - 1] + sizes[b - 1]) for a, b in zip(first, first + segments)]
    return pa.RecordBatch.from_arrays([
        pa.array([row.tobytes() for row in ids], pa.binary()), pa.array([row.tobytes() for row in positions], pa.binary()),
        pa.array(lengths, pa.list_(pa.int32())),
        pa.ListArray.from_arrays(bounds, doc_ids.take(pa.array(owner))),
        pa.ListArray.from_arrays(bounds, pa.array(cuts[:-1][order] - offsets[:-1][owner], pa.int64())),
    ], names=["ids", "positions", "cumulative_lengths", "doc_ids", "doc_starts"])


def tokenizer_of(ranks: bytes) -> tiktoken.Encoding:
    """A byte-pair tokenizer from the content of a rank file; it has no special tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={})


def encode_text(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    cuts = [0, *(found.end() for found in LONG_BLANK.finditer(text)), len(text)]
    return [token for a, b in zip(cuts, cuts[1:]) for token in tokenizer.encode_ordinary(text[a:b])]


def rank_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def pack_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE_TOKENS,
               padding: int = 0, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the texts of ``docs`` and pack their tokens into sequences of ``length`` tokens.

    Each row is one row of the id matrix.  ``ids`` holds ``length`` little-endian 32-bit
    integers and ``positions`` as many 16-bit ones, which start at 0 in every segment
    (32-bit ones if ``length`` is above 65,536);
    ``padding`` fills the rest of the ids.  ``cumulative_lengths`` has the segment bounds
    after a 0.  ``doc_ids`` and ``doc_starts`` tell where each segment comes from, so the
    documents can be put together again.  Only documents longer than a sequence are cut.
    NULL and empty texts add no segment; documents with a NULL or repeated id are packed
    too.  ``tokenizer_file`` has the tokens and their ranks; it is read once by the driver
    and defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    ranks = rank_file(tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(ranks)
        for batch in batches:
            done = 0
            for texts in blocks(batch.column("text")):
                doc_ids = batch.column("id").slice(done, len(texts))
                done += len(texts)
                encoded = [np.array(encode_text(tokenizer, text), dtype=np.int64) for text in texts]
                offsets = np.cumsum([0, *map(len, encoded)])
                if offsets[-1]:
                    yield pack_block(doc_ids, np.concatenate(encoded), offsets, length, padding)

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, SEQUENCES)
