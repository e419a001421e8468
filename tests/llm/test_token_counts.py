"""Word-piece counts equal those of cutting off the longest piece again and again."""

import random

from pyspark.sql import SparkSession

from airlog.llm import token_counts


def _pieces(word: bytes, vocabulary: set[bytes]) -> int:
    count = 0
    while word:
        size = next((n for n in range(len(word), 1, -1) if word[:n] in vocabulary), 1)
        word, count = word[size:], count + 1
    return count


def test_counts_equal_repeated_longest_match():
    rng = random.Random(2)
    for _ in range(40):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randint(2, 7))) for _ in range(rng.randint(0, 60))}
        words = [bytes(rng.choices(b"abcd", k=rng.randint(0, 30))) for _ in range(100)]
        found = token_counts.LongestMatch(vocabulary).count(words)
        assert found.tolist() == [_pieces(w, vocabulary) for w in words]


def test_texts_count_as_their_words(spark: SparkSession):
    texts = ["the cat", "", None, " \n ", "über  den\tWolken " * 3000, "x" * 20000, "the cat"]
    vocabulary = set(token_counts.vocabulary_of(token_counts.definition_of(None)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows.select("doc_id", token_counts.count_pieces("text").alias("n")).collect()
    expected = {i: [_pieces(b" " + w.encode(), vocabulary) for w in (t or "").split()] for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n.n_words, r.n.n_pieces) for r in found} == {i: (len(c), sum(c)) for i, c in expected.items()}
