"""The character model against a direct computation, and its judgement of made-up good and bad texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import SparkSession

from airlog.llm import perplexity


def _direct_log_p(trusted: list[str], text: str) -> float:
    """Interpolated Kneser-Ney with dictionaries, straight from its definition."""
    order = perplexity.ORDER
    counts: dict[int, Counter] = {order: Counter()}
    for t in trusted:
        padded = "\n" * (order - 1) + t
        counts[order].update(padded[i:i + order] for i in range(len(t)))
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    totals, off = {}, {}
    for n, grams in counts.items():
        n1, n2, n3, n4 = (max(1, sum(c == k for c in grams.values())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        d = [min(k - 0.1, max(0.1, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        off[n] = {g: d[min(c, 3) - 1] for g, c in grams.items()}
        totals[n] = defaultdict(lambda: [0, 0.0])
        for g, c in grams.items():
            totals[n][g[:-1]][0] += c
            totals[n][g[:-1]][1] += off[n][g]

    def p(gram: str) -> float:
        if not gram:
            return 1 / (len(counts[1]) + 1)
        n = len(gram)
        if gram[:-1] not in totals[n]:
            return p(gram[1:])
        total, mass = totals[n][gram[:-1]]
        return (counts[n][gram] - off[n].get(gram, 0)) / total + mass / total * p(gram[1:])

    padded = "\n" * (order - 1) + text
    return sum(math.log(p(padded[i:i + order])) for i in range(len(text)))


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["the", "river", "was", "wide", "and", "slow", "that", "winter"]) for _ in range(words))


@pytest.mark.parametrize("shard_entries", [10**6, 40])
def test_scores_equal_the_definition(spark: SparkSession, monkeypatch, shard_entries: int):
    monkeypatch.setattr(perplexity, "SHARD_ENTRIES", shard_entries)
    rng = random.Random(4)
    trusted = [_prose(rng, 30) for _ in range(20)] + ["größe 😀"]
    texts = {1: _prose(rng, 12), 2: "the RIVER!! was zzz", 3: "", 4: "größe 😀 é"}
    model = perplexity.train(spark.createDataFrame([("en", t) for t in trusted], "lang string, text string"))
    docs = spark.createDataFrame([(i, "en", t) for i, t in texts.items()], "doc_id int, lang string, text string")
    found = {r.id: r.log_p for r in perplexity.score(docs, model).collect()}
    as_units = str.maketrans({"😀": ""})  # one character of two UTF-16 units
    for i, text in texts.items():
        assert found[i] == pytest.approx(_direct_log_p([t.translate(as_units) for t in trusted], text.translate(as_units)), abs=1e-6)


def test_only_bad_documents_go(spark: SparkSession):
    rng = random.Random(6)
    rows = [(i, _prose(rng, rng.randint(1, 80)), "en", 0) for i in range(60)]
    rows += [(100, "QX!! ZZKW%%% " * 20, "en", 0), (101, None, "en", 0), (102, "", None, 0), (103, "Ein Satz.", "de", 0), (None, "the river", "en", 0), (3, "the river", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, `limit` int")
    trusted = spark.createDataFrame([(i,) for i in range(30)] * 2 + [(None,)], "doc_id int")
    kept = perplexity.drop_low_quality(docs, trusted)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id != 100)


def test_a_repeated_word_is_of_low_quality(spark: SparkSession):
    """Its letters are those of trusted text, so only a limit close to that of unseen trusted text tells it apart."""
    rng = random.Random(2)
    rows = [(i, _prose(rng, rng.randint(40, 80))) for i in range(400)] + [(1000, "the " * 100), (1001, "was " * 300)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id int, text string, lang string")
    found = perplexity.quality(docs, docs.where("doc_id < 200")).collect()
    rejected = {r.doc_id for r in found if not r.good}
    assert rejected >= {1000, 1001} and len(rejected) <= 4


def test_empty_tables(spark: SparkSession):
    docs = spark.createDataFrame([(1, "text", "en")], "doc_id int, text string, lang string")
    none = docs.where("false")
    assert perplexity.drop_low_quality(none, none).count() == 0
    assert perplexity.drop_low_quality(docs, none).count() == 1


def test_the_model_does_not_pass_through_the_driver(spark: SparkSession, monkeypatch):
    """It grows with the trusted text, so tasks hand it on by the shared folder."""
    model = perplexity.train(spark.createDataFrame([("en", "the river was wide")], "lang string, text string"))
    docs = spark.createDataFrame([(1, "en", "the river")], "doc_id int, lang string, text string")

    def refused(*_):
        raise AssertionError("the model was sent to the driver")

    monkeypatch.setattr(type(docs), "toArrow", refused)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refused)
    assert [r.units for r in perplexity.score(docs, model).collect()] == [9]
