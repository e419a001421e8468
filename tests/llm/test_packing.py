"""Packing keeps every token, fills sequences tightly and never exceeds their length."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from airlog.llm import packing

LENGTH = 16


def _brute_best_fit(sizes: list[int], length: int) -> list[int]:
    """Numbers of tokens per sequence when each piece goes to the fullest sequence with room for it."""
    filled: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, n in enumerate(filled) if n + size <= length]
        if fits:
            filled[max(fits, key=lambda i: filled[i])] += size
        else:
            filled.append(size)
    return sorted(filled)


def test_best_fit_equals_a_search_over_all_sequences():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randint(1, LENGTH) for _ in range(rng.randint(0, 60))]
        placed = packing.best_fit(np.array(sizes, dtype=np.int64), LENGTH)
        assert sorted(np.bincount(placed, weights=sizes).astype(int)) == _brute_best_fit(sizes, LENGTH)


def _documents(rows: list, length: int) -> dict[int, list[int]]:
    """The token ids of every document, put together from its segments."""
    found: dict[int, dict[int, list[int]]] = {}
    for row in rows:
        ids, positions = np.frombuffer(row["ids"], "<i4"), np.frombuffer(row["positions"], "<u2")
        bounds = row["cumulative_lengths"]
        assert len(ids) == len(positions) == length and bounds[0] == 0 and (ids[bounds[-1]:] == -1).all()
        for doc, start, a, b in zip(row["doc_ids"], row["doc_starts"], bounds, bounds[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    return {doc: [t for start in sorted(parts) for t in parts[start]] for doc, parts in found.items()}


def test_token_lists_can_be_put_together_again():
    rng = random.Random(5)
    docs = [[rng.randint(1, 999) for _ in range(rng.choice([0, 1, 5, 16, 17, 50]))] for _ in range(200)]
    offsets = np.cumsum([0, *map(len, docs)])
    packed = packing.pack_block(pa.array(range(200), pa.int64()), np.array(sum(docs, [])), offsets, LENGTH, -1)
    assert _documents(packed.to_pylist(), LENGTH) == {i: ids for i, ids in enumerate(docs) if ids}


def test_texts_can_be_decoded_again(spark: SparkSession):
    texts = ["One text.", "", None, "långa ord " * 700, "x", "x", "a" + " " * 200_000 + "b", "<|endoftext|>"]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    found = _documents(packing.pack_texts(rows, length=64, padding=-1).collect(), 64)
    tokenizer = packing.tokenizer_of(packing.rank_file(None))
    decoded = {doc: tokenizer.decode(ids) for doc, ids in found.items()}
    assert decoded == {i: t for i, t in enumerate(texts) if t}


def test_an_empty_table_gives_no_sequence(spark: SparkSession):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_positions_of_very_long_sequences(spark: SparkSession):
    docs = spark.createDataFrame([(1, " a b" * 50_000)], "doc_id int, text string")
    (row,) = packing.pack_texts(docs, length=131_072).collect()
    n = row.cumulative_lengths[-1]
    assert n == 100_000 and np.array_equal(np.frombuffer(row.positions, "<u4")[:n], np.arange(n))
