"""Runnable jobs over a corpus folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlog.llm import byte_pairs, decontamination, exact_dedup, licences, manifest, packing
from airlog.llm import near_duplicates as near_dups
from airlog.llm import personal_data as pii
from airlog.llm import perplexity, repeated_lines, token_alignment, token_counts, web_archives
from airlog.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and the items they come from."""
    found = decontamination.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, which document of equal text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its e-mail and IP addresses, card and phone numbers, and other personal data found."""
    found = pii.personal_data(read_table(spark, root, "documents"))
    base = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(pii.describe(of(*base)), 256).alias("base_sha256"),
        pii.describe(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document, digests of its byte-pair token ids and of the text decoded from them."""
    ids = read_table(spark, root, "documents").select("doc_id", byte_pairs.encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(byte_pairs.decode("ids"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the group of texts that share at least 85 % of their three-word shingles with each other."""
    return near_dups.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as web archives and read them back: per page, its payload's size and digest, and where it is stored."""
    files = web_archives.write_archives(read_table(spark, root, "pages"))
    records = web_archives.read_archives(files, with_data=False).where("last")
    return records.select(F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The documents' tokens, packed into training sequences of 2048 tokens."""
    return packing.pack_texts(read_table(spark, root, "documents"))


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its number of words and of word pieces by greedy longest match."""
    return read_table(spark, root, "documents").select("doc_id", token_counts.count_pieces("text").alias("n")).select("doc_id", "n.*")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the licence notices among its lines and their families."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", licences.licences("text", licences.train_on(docs)).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people found good and not toxic."""
    return read_table(spark, root, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its perplexity under a model of trusted text, and whether it is within its language's limit."""
    found = perplexity.quality(read_table(spark, root, "documents"), trusted_documents(spark, root))
    return found.select("doc_id", "lang", "perplexity", "limit", "good")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its lines many documents share, and a digest of the text without them."""
    docs = read_table(spark, root, "documents")
    left = docs.select("doc_id", repeated_lines.without_shared_lines(docs).alias("left"))
    return left.select("doc_id", "left.n_lines", "left.n_dropped", F.sha2("left.text", 256).alias("kept_sha256"))


def row_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Build a hash tree over the documents and check the rows of a damaged copy against it.

    In the copy, about every seventh document, chosen by a checksum of its id, states one
    character too many; only such rows fail the check.
    """
    docs = read_table(spark, root, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = F.when(damaged, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = docs.select("doc_id", "lang", manifest.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                       manifest.row_digest("doc_id", "source", "lang", received, "text").alias("received"))
    proven = manifest.manifest(rows, "leaf", tree="lang", order="doc_id")
    return proven.select("row.doc_id", "row.leaf", "subroot", "root", manifest.siblings_digest("proof").alias("proof_sha256"),
                         manifest.folded_root("row.received", "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how its byte-level tokens match its pieces, with a digest of the groups in which they do."""
    docs = read_table(spark, root, "documents")
    found = token_alignment.align_tokens(docs, groups=lambda groups: F.sha2(groups, 256))
    return found.withColumnRenamed("groups", "groups_sha256").withColumn("doc_id", F.col("doc_id").cast("long"))
