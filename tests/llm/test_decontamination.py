"""Benchmark overlap against a direct search for every window."""

import random
import re

from pyspark.sql import SparkSession

from airlog.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_overlap_equals_a_direct_search(spark: SparkSession):
    rng = random.Random(9)
    vocabulary = ["the", "a", "River", "über", "x1", "İstanbul", "of", "K"]
    benchmark = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 13, 20])))) for i in range(8)]
    benchmark += [(20, "short"), (21, ""), (22, None), (23, "short")]
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))) for i in range(60)]
    docs += [(100 + i, f"{docs[i][1]}, {benchmark[i % 8][1].upper().replace(' ', '--')}! end") for i in range(20)] + [(200, None), (201, "!!"), (202, "Short")]
    windows = [(item, w[s:s + 13]) for item, text in benchmark if (w := _words(text)) for s in range(max(1, len(w) - 12))]

    expected = {}
    for doc, text in docs:
        words, hit, items = _words(text), set(), set()
        for item, window in windows:
            for s in range(len(words) - len(window) + 1):
                if words[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    items.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words))

    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id int, text string, gram string")
    items = spark.createDataFrame(benchmark, "item_id int, text string")
    found = decontamination.benchmark_overlap(table, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    clean = decontamination.drop_contaminated(table, items)
    assert clean.columns == table.columns and {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[3]}
    cut = {r.doc_id: r.text for r in decontamination.cut_benchmark_spans(table, items).collect()}
    assert {i: len(_words(t)) for i, t in cut.items()} == {i: e[0] - e[1] for i, e in expected.items()}


def test_empty_tables(spark: SparkSession):
    none = spark.createDataFrame([], "doc_id int, item_id int, text string")
    docs = spark.createDataFrame([(1, "a text")], "doc_id int, text string")
    assert decontamination.drop_contaminated(docs, none).count() == 1
    assert decontamination.drop_contaminated(none, none).count() == 0


def test_spans_are_cut_where_they_stand(spark: SparkSession):
    item = " ".join(f"item{i}" for i in range(13))
    texts = {1: f'"Before {item}, after."', 2: f"Before {item}, after.", 3: f"- {item}", 4: item, 5: "\n\nclean text\n"}
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    cut = decontamination.cut_benchmark_spans(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), items)
    assert {r.doc_id: r.text for r in cut.collect()} == {1: '"Before after."', 2: "Before after.", 3: "- ", 4: "", 5: texts[5]}


def test_windows_with_one_longest_word(spark: SparkSession):
    """Made-up items that all hold the same longest word, at different places."""
    rng = random.Random(3)
    items = []
    for i in range(300):
        words = [f"w{rng.randrange(10_000)}" for _ in range(13)]
        words[i % 13] = "incomprehensibilities"
        items.append((i, " ".join(words)))
    docs = [(i, f"intro {text} {items[i - 1][1][:40]}") for i, text in items]
    found = decontamination.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == {i: (13, [str(i)]) for i, _ in items}
