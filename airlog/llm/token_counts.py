"""Word-piece counts by greedy longest match, in time linear in the text.

A trie holds the vocabulary.  Where a word leaves the trie, a failure link leads to
the node of what remains once the matched pieces are taken off, and a stored number
tells how many pieces that were.  So the count of a word follows from one walk, and
no piece is ever built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from airlog.llm.byte_pairs import blocks, byte_letters, definition_of


class LongestMatch:
    """The automaton of a vocabulary; bytes that the vocabulary lacks count as pieces of their own."""

    def __init__(self, vocabulary: Iterable[bytes]):
        pieces = {p for p in vocabulary if p} | {bytes([b]) for b in range(256)}
        edges: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges[node].setdefault(byte, len(edges))
                if node == len(edges):
                    edges.append({})
                    whole.append(False)
            whole[node] = True

        fail, popped = [0] * len(edges), [0] * len(edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in edges[parent].items():
                if whole[node]:
                    popped[node] = 1
                else:
                    rest, popped[node] = fail[parent], popped[parent]
                    while byte not in edges[rest]:
                        popped[node] += popped[rest]
                        rest = fail[rest]
                    fail[node] = edges[rest][byte]
                queue.append(node)

        steps = sorted((node * 256 + byte, to) for node, out in enumerate(edges) for byte, to in out.items())
        self.keys, self.targets = (np.array(column, dtype=np.int64) for column in zip(*steps))
        self.fail, self.popped = np.array(fail, dtype=np.int64), np.array(popped, dtype=np.int64)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of pieces of each word; all words take their next byte together."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        # Words are sorted by length, so those that are longer than a position come first.
        longer = len(words) - np.cumsum(np.bincount(sizes, minlength=1))
        node, pieces = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        for position, live in enumerate(longer[:-1]):
            byte = text[starts[:live] + position]
            waiting = np.arange(live)
            while len(waiting):
                keys = node[waiting] * 256 + byte[waiting]
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                moves = self.keys[at] == keys
                node[waiting[moves]] = self.targets[at[moves]]
                waiting = waiting[~moves]
                pieces[waiting] += self.popped[node[waiting]]
                node[waiting] = self.fail[node[waiting]]
        while node.any():
            pieces += self.popped[node]
            node = self.fail[node]
        result = np.empty_like(pieces)
        result[order] = pieces
        return result


def vocabulary_of(definition: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file as bytes."""
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    return [bytes(byte_of[c] for c in token) for token in json.loads(definition)["model"]["vocab"] if all(c in byte_of for c in token)]


def count_pieces(text: str | Column, tokenizer_file: str | None = None) -> Column:
    """Number of words and of word pieces of a text, as a struct of ``n_words`` and ``n_pieces``.

    Words are separated by ASCII white space, and each begins with one space, as in the
    vocabulary.  From its start, every word is cut into the longest pieces that the
    vocabulary has.  NULL and empty texts have no words.  ``tokenizer_file`` is the JSON
    file of a byte-level tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    automaton = LongestMatch(vocabulary_of(definition_of(tokenizer_file)))

    def counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[bytes] = []
        ends = [0]
        for value in texts:
            found += value.encode().split()
            ends.append(len(found))
        number = {word: i for i, word in enumerate(dict.fromkeys(found))}
        pieces = automaton.count([b" " + word for word in number])
        rows = np.fromiter(map(number.__getitem__, found), dtype=np.int64, count=len(found))
        totals = np.concatenate([[0], np.cumsum(pieces[rows])])
        return np.diff(ends), np.diff(totals[ends])

    @F.arrow_udf("struct<n_words:bigint,n_pieces:bigint>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [counts(block) for block in blocks(texts)]
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts)],
                                             names=["n_words", "n_pieces"])

    return of(text)
