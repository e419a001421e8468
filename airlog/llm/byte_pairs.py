"""Byte-level byte-pair encoding of texts, many words at a time.

The distinct words of a block of texts lie in one flat symbol array.  In each round
the neighbouring pairs of all words are looked up by binary search in the sorted pair
table, and every word merges its pair of lowest rank, until no word has one left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of text whose words are merged together; bounds the memory of a task.
BLOCK_CHARS = 2_000_000
#: Token ids that are decoded together.
BLOCK_TOKENS = 1_000_000
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else the next free one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(free)) for b in range(256)]


def gather(flat: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``rows`` of a ragged array; also the ends of the copies, after a leading 0."""
    sizes = np.diff(offsets)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    shift = np.repeat(offsets[:-1][rows] - ends[:-1], sizes)
    return flat[np.arange(ends[-1]) + shift], ends


class BytePairs:
    """A byte-level tokenizer read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocabulary = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in data["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)[order]
        byte_of = {c: b for b, c in enumerate(letters)}
        tokens = [b""] * self.size
        for token, i in {**vocabulary, **self.special}.items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.words = regex.compile(WORDS)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, concatenated, and the offsets of each word's ids."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owner = [], []
        while len(symbols):
            pairs = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            chosen = (rank == best) & (best < NO_RANK)
            # In a run such as "aaa" the same pair overlaps itself; every second one counts, from the left.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
            chosen &= (place - run_start) % 2 == 0
            merged = np.flatnonzero(chosen)
            symbols[merged] = self.merged[at[merged]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[merged + 1] = False
            finished = best == NO_RANK
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            stay &= ~finished
            symbols, owner = symbols[stay], owner[stay]
        owner = np.concatenate([np.zeros(0, dtype=np.int64), *done_owner])
        ids = np.concatenate([np.zeros(0, dtype=np.int64), *done_symbols])[np.argsort(owner, kind="stable")]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])

    def _split(self, text: str) -> list[str]:
        if self.split_special is None or not self.split_special.search(text):
            return self.words.findall(text)
        parts = self.split_special.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.words.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, concatenated, and the offsets of each text's ids."""
        found: list[str] = []
        ends = [0]
        for text in texts:
            found += self._split(text)
            ends.append(len(found))
        distinct = dict.fromkeys(found)
        number = dict(zip(distinct, range(len(distinct))))
        rows = np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found))
        special = [w for w in self.special if w in number]
        ids, offsets = self.merge([b"" if w in self.special else w.encode() for w in distinct] if special else [w.encode() for w in distinct])
        for word in special:
            at = number[word]
            ids = np.insert(ids, offsets[at], self.special[word])
            offsets[at + 1:] += 1
        flat, word_ends = gather(ids, offsets, rows)
        return flat, word_ends[ends]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of ragged token ids; ids outside the vocabulary add nothing, broken UTF-8 becomes U+FFFD."""
        known = (ids >= 0) & (ids < self.size)
        flat, ends = gather(self.token_bytes, self.token_offsets, np.where(known, ids, 0))
        if not known.all():
            sizes = np.diff(ends)
            flat = flat[np.repeat(known, sizes)]
            ends = np.concatenate([[0], np.cumsum(np.where(known, sizes, 0))])
        data, ends = flat.tobytes(), ends[offsets]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def definition_of(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in blocks of bounded length; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    yield block


def encode(text: str | Column, tokenizer_file: str | None = None) -> Column:
    """Token ids of a text column as an array of integers; NULL and empty texts give an empty array.

    ``tokenizer_file`` is the JSON file of a byte-level tokenizer, read once by the
    driver; it defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.  Strings of
    special tokens in a text become those tokens.
    """
    definition = definition_of(tokenizer_file)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = BytePairs(definition)
        for texts in batches:
            parts = []
            for block in blocks(texts):
                ids, offsets = tokenizer.encode(block)
                parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts)

    return ids_of(text)


def decode(ids: str | Column, tokenizer_file: str | None = None) -> Column:
    """The text of an array of token ids; special tokens are written out, a NULL array gives an empty text."""
    definition = definition_of(tokenizer_file)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = BytePairs(definition)
        for lists in batches:
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            # Rows whose ids begin in the same stretch of tokens are decoded together.
            cuts = np.flatnonzero(np.diff(ends[:-1] // BLOCK_TOKENS)) + 1
            parts = []
            for a, b in zip([0, *cuts], [*cuts, len(lists)]):
                flat = lists.slice(a, b - a).flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                parts.append(pa.array(tokenizer.decode(flat, ends[a:b + 1] - ends[a]), pa.string()))
            yield pa.concat_arrays(parts)

    return text_of(ids)
