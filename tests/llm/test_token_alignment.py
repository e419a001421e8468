"""Alignments equal those found token by token with the tokenizers' own libraries."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airlog.llm import token_alignment
from airlog.llm.byte_pairs import byte_letters


def _groups(texts: list[str | None]) -> list[list[tuple[list[int], list[int]]]]:
    """Per text, the ids of both tokenizers in every group."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}

    def piece_bytes(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()

    result = []
    for text in texts:
        groups: list = []
        if text:
            tokens = [[(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                      [(i, piece_bytes(i)) for i in b.encode(text)]]
            if all(b"".join(part for _, part in kind) == b" " + text.encode() for kind in tokens):
                ends = []
                for kind in tokens:
                    at, found = 0, []
                    for i, part in kind:
                        at += len(part)
                        found.append((at, i))
                    ends.append(found)
                start = 0
                for cut in sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]}):
                    groups.append(tuple([i for e, i in kind if start < e <= cut] for kind in ends))
                    start = cut
        result.append(groups)
    return result


@pytest.mark.parametrize("partitions", [8, 200])
def test_alignment_equals_the_libraries(spark: SparkSession, partitions: int):
    rng = random.Random(4)
    parts = ["  ", "\n", "'ll", "aaa", "é", "中", "̀", "😀", "<|endoftext|>", "<s>", " the", "123", "!?", "　", "B", " tokenizer", "▁", " Ünder"]
    texts = [None, "", " ", "▁", "<unk>", "a" * 30_000, " the same text" * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)]
    texts += [texts[-1]] * 200 + [None] * 5
    expected = _groups(texts)
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id int, text string, copies int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(texts)
    for i, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert found[i] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                            sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), text)


def test_empty_table_and_digests(spark: SparkSession):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    rows = spark.createDataFrame([(1, "a word"), (1, "a word"), (None, None)], "doc_id int, text string")
    whole = [r.groups for r in token_alignment.align_tokens(rows).collect()]
    lengths = [r.groups for r in token_alignment.align_tokens(rows, groups=lambda groups: F.length(groups).cast("string")).collect()]
    assert sorted(whole)[0] == "" and len(set(whole)) == 2
    assert sorted(lengths) == sorted(str(len(text)) if text else "" for text in whole)
