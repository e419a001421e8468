"""Lines that many documents share are dropped as a plain count over all lines would drop them."""

import random

import numpy as np
import pytest
from pyspark.sql import SparkSession

from airlog.llm import repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def _expected(rows: list[tuple], min_documents: int, min_chars: int) -> list[tuple]:
    """Per row: lines, dropped lines and the text that is left, by counting over all rows."""
    holders: dict[str, list[int]] = {}
    for i, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")}:
            holders.setdefault(key, []).append(-2**63 if i is None else i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key := _key(line)) < min_chars or len(holders[key]) < min_documents
                or (-2**63 if i is None else i) == max(holders[key])]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, *map(str, row)))


@pytest.mark.parametrize("shard_lines", [repeated_lines.SHARD_LINES, 7])
def test_lines_equal_a_plain_count(spark: SparkSession, monkeypatch, shard_lines: int):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    rng = random.Random(3)
    pool = [f"{'Ä' if n % 3 else 'Shared'} line number {n} of the pool" for n in range(60)]
    pool += ["ééééééééééééééééééé", "éééééééééééééééééééé", "x" * 19, "Y" * 20, "", " ", "a\x00b" * 9, "menu " * 9000]
    rows: list[tuple] = [(-1, None), (-2, ""), (-3, "\n\n"), (None, pool[0]), (None, f"{pool[0]}\n{pool[0]}"), (400, pool[1]), (400, pool[1])]
    for i in range(300):
        lines = rng.choices(pool, k=rng.randint(1, 6)) + [f"the only line of this kind {i}"]
        rows.append((i, "\n".join(rng.choice(["", " ", "\t\r"]) + (line.upper() if line.isascii() and rng.random() < 0.3 else line) for line in lines)))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id int, text string, h0 string").repartition(5)
    kept = docs.select("doc_id", repeated_lines.without_shared_lines(docs).alias("left")).select("doc_id", "left.*")
    assert _sorted([tuple(r) for r in kept.collect()]) == _sorted(_expected(rows, 3, 20))
    dropped = repeated_lines.drop_shared_lines(docs, min_documents=2, min_chars=1)
    assert dropped.columns == docs.columns
    assert _sorted([(r.doc_id, r.text) for r in dropped.collect()]) == _sorted([(r[0], r[3]) for r in _expected(rows, 2, 1)])


def test_empty_table(spark: SparkSession):
    assert repeated_lines.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_hash_gets_a_place_of_its_own():
    hashes = np.random.default_rng(1).integers(0, 2**64, (50_000, 2), dtype=np.uint64)
    index = repeated_lines.PerfectHash.of(hashes)
    assert sorted(index.places(hashes)) == list(range(len(hashes)))
    assert index.words.nbytes * 8 < 5 * len(hashes)
