"""Exact and near deduplication against brute force over small made-up tables."""

import hashlib
import random

import pytest
from pyspark.sql import Row, SparkSession

from airlog.llm import exact_dedup, near_duplicates


def test_exact_duplicates_keep_the_largest_id(spark: SparkSession):
    rng = random.Random(1)
    texts = ["", None, "a", "A", "a ", "long " * 5000, *["copy"] * 30]
    rows = [(i, rng.choice(texts), "clash") for i in range(400)] + [(7, "a", "clash"), (None, "copy", "clash"), (None, "alone", "clash")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, hash string")
    groups: dict[str, list] = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    found = exact_dedup.exact_duplicates(docs).collect()
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = by_sha[r.text_sha256]
        largest = max((i for i in ids if i is not None), default=None)
        assert r.doc_id in ids and r.keep_id == largest and r.group_size == len(ids)
        assert not r.kept or r.doc_id == largest
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.text or "" for r in kept.collect()} == set(groups)


def test_exact_duplicates_of_an_empty_table(spark: SparkSession):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def _shingles(text: str | None, words: int) -> frozenset:
    found = (text or "").lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def _components(rows: list[tuple], words: int, percent: int) -> dict[int, int]:
    """The smallest id that each document reaches, from comparing all pairs."""
    sets = {i: _shingles(text, words) for i, text in rows}
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if smallest[b] < smallest[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    smallest[a], changed = smallest[b], True
    return smallest


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark: SparkSession):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    originals = [[rng.choice(vocabulary) for _ in range(rng.randint(40, 120))] for _ in range(25)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "Two  WORDS"), (5, "one")]
    for i in range(6, 156):
        words = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2, 8])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id int, text string, member string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()}
    expected = _components(rows, 3, 85)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(_shingles(t, 3)) for i, t in rows}
    kept = near_duplicates.drop_near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id for r in kept} == set(expected.values()) and isinstance(kept[0], Row) and kept[0].member == "clash"


@pytest.mark.parametrize("part_members", [near_duplicates.PART_MEMBERS, 7])
def test_near_duplicates_among_texts_of_one_template(spark: SparkSession, monkeypatch, part_members: int):
    """Made-up form letters, which all share most of their text, so that regions are crowded with different texts."""
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", part_members)
    rng = random.Random(5)
    letter = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(500):
        words = list(letter)
        for field in range(10):
            words[10 + 20 * field] = f"value{field}x{rng.randrange(20)}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), words=3, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == _components(rows, 3, 80)


def test_near_duplicates_of_odd_tables(spark: SparkSession):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert near_duplicates.drop_near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], "doc_id int, text string")
    assert sorted(str(r.doc_id) for r in near_duplicates.drop_near_duplicates(rows).collect()) == ["1", "1", "None"]
