"""Encoding equals that of the tokenizers library, and decoding gives the text back."""

import os
import random

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airlog.llm import byte_pairs


def test_ids_equal_the_library(spark: SparkSession):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    rng = random.Random(7)
    parts = ["  ", "\n", "'ll", "aaa", "é", "中", "̀", "😀", "<|endoftext|>", " the", "123", "!?", "　", "B"]
    texts = ["", None, "a" * 30_000, " " * 9000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("doc_id", byte_pairs.encode("text").alias("ids"))
    found = rows.select("doc_id", "ids", byte_pairs.decode("ids").alias("back")).collect()
    expected = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert {r.doc_id: r.ids for r in found} == dict(enumerate(expected))
    assert {r.doc_id: r.back for r in found} == {i: t or "" for i, t in enumerate(texts)}


def test_odd_ids(spark: SparkSession):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [-5, 99_999_999]), (4, [None, 50256])], "doc_id int, ids array<int>")
    assert {r[0]: r[1] for r in rows.select("doc_id", byte_pairs.decode("ids")).collect()} == {1: "", 2: "", 3: "", 4: "<|endoftext|>"}
