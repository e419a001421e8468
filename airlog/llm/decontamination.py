"""Removal of benchmark passages from training texts.

Every benchmark item is cut into windows of consecutive words, which form a broadcast
hash table.  Training texts are scanned word by word for the longest words of windows;
around such a word, every run of words that could be a window is looked up in the
table by its hash and compared in full.
Words are runs of digits, ASCII letters (in either case) and non-ASCII characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.llm.joins import broadcast_if_short
from airlog.llm.storage import stored

WINDOW_WORDS = 13
#: A text is contaminated when at least one word in this many lies in a benchmark window.
WORDS_PER_HIT = 20
#: Largest number of windows to broadcast at once; more are looked up in several passes.
MAX_BROADCAST_WINDOWS = 100_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def _words(text: Column) -> Column:
    """The text cut at its gaps; a gap at either end leaves an empty string there."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR)


def _count(words: Column) -> Column:
    ends = (F.get(words, F.lit(0)) == "").cast("long") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("long")
    return F.size(words) - ends


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """The distinct word windows of the items.

    An item of fewer words than a window is one window; an item without words has
    none.  Columns: ``gram`` (the words, joined by spaces), ``length``, ``offset`` of
    the longest word within the window, that word in lower case (``anchor``), and the
    sorted ids of the ``items`` that hold the window.
    """
    items = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"),
                             F.filter(_words(F.translate(text_column, UPPER, LOWER)), lambda w: w != "").alias("words")
                             ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = (items.select("item", "words", F.explode(starts).alias("start"))
               .select("item", F.slice("words", F.col("start"), F.lit(window)).alias("words"))
               .groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")))
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("w"), i.alias("i"))))
    return windows.withColumn("longest", longest).select(
        F.array_join("words", " ").alias("gram"), F.size("words").alias("length"),
        F.col("longest.i").alias("offset"), F.lower("longest.w").alias("anchor"), "items")


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the windows occur in the texts (``start``, ``length``); a text without any gives a row of NULLs."""
    anchors = [r[0] for r in windows.select("anchor").distinct().collect()]
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.lower(F.get("words", i)).isin(anchors))
    words = (texts.select("id", "hash", _count(F.col("words")).alias("n_words"), "words", places.alias("places"))
             .select("id", "hash", "n_words", "words", F.explode_outer("places").alias("at")))
    # A word that many windows share still has few places in them: at most one for each place and length.
    places_in_window = windows.groupBy("anchor").agg(F.collect_set(F.struct("offset", "length")).alias("fits"))
    runs = (words.join(F.broadcast(places_in_window), F.lower(F.get("words", F.col("at"))) == F.col("anchor"), "left")
            .select("id", "hash", "n_words", "words", "at", F.explode_outer("fits").alias("fit"))
            .withColumn("start", F.col("at") - F.col("fit.offset")))
    run = F.when(F.col("start") >= 0, F.translate(F.array_join(F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("fit.length")), " "), UPPER, LOWER))
    table = F.broadcast(windows.select(F.xxhash64("gram").alias("key"), "gram", F.col("offset").alias("window_offset"), "length", "items"))
    return (runs.select("id", "hash", "n_words", "start", "fit", run.alias("run"))
            .join(table, (F.xxhash64("run") == F.col("key")) & (F.col("run") == F.col("gram")) & (F.col("fit.offset") == F.col("window_offset")), "left")
            .select("id", "hash", "n_words", "start", "length", "items"))


def _covered(spans: Column) -> Column:
    """Number of words that lie in at least one of the spans."""
    zero = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(done: Column, span: Column) -> Column:
        end = (span["start"] + span["length"]).cast("long")
        new = F.greatest(end - F.greatest(span["start"].cast("long"), done["end"]), F.lit(0).cast("long"))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["end"], end).alias("end"))

    return F.aggregate(F.array_sort(spans), zero, add, lambda done: done["words"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each text lies in windows of benchmark items.

    Columns: the id, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``spans`` (the occurrences as word ``start``, one more if the text starts with a gap, and ``length``), ``items`` (sorted ids
    of the items whose windows occur), ``contaminated`` and ``text_hash``.  A NULL or
    empty text has no words and is clean.  Rows that repeat both id and text give one
    row; rows that share only the id give one each.
    """
    windows = benchmark_windows(benchmark, window=window)
    passes = max(1, -(-windows.count() // MAX_BROADCAST_WINDOWS))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"), _words(F.col(text_column)).alias("words"))
    found = reduce(DataFrame.unionByName, [
        _occurrences(texts, windows.where(F.pmod(F.xxhash64("gram"), F.lit(passes)) == p)) for p in range(passes)])
    hit = F.col("length").isNotNull()
    per_text = found.groupBy("id", "hash").agg(
        F.max("n_words").alias("n_words"),
        F.collect_list(F.when(hit, F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    per_text = per_text.withColumn("n_hit", _covered(F.col("spans")))
    return per_text.select(
        F.col("id").alias(id_column), "n_words", "n_hit", "spans", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
        F.col("hash").alias("text_hash"))


def _with_overlap(docs: DataFrame, found: DataFrame, id_column: str, text_column: str, how: str) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"), F.xxhash64(text_column).alias("row_hash"))
    return rows.join(found, F.col("row_id").eqNullSafe(F.col(id_column)) & (F.col("row_hash") == F.col("text_hash")), how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns unchanged."""
    bad = stored(benchmark_overlap(docs, benchmark, id_column, text_column).where("contaminated").select(id_column, "text_hash"), "contaminated")
    return _with_overlap(docs, broadcast_if_short(bad), id_column, text_column, "left_anti").select("row.*")


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every word inside a benchmark window cut from the text, and the gap that follows it.

    All rows and columns stay; texts without benchmark words are unchanged.
    """
    hits = benchmark_overlap(docs, benchmark, id_column, text_column).where("n_hit > 0")
    joined = _with_overlap(docs, hits, id_column, text_column, "left")
    text = F.col("row")[text_column]
    pieces = F.regexp_extract_all(text, F.lit(WORD + GAP), F.lit(0))
    # Spans count the empty string in front of a leading gap.
    first = F.when(text.rlike("^" + SEPARATOR), 1).otherwise(0)
    outside = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: (i + first >= s["start"]) & (i + first < s["start"] + s["length"])))
    cut = F.concat(F.regexp_extract(text, "^" + GAP, 0), F.array_join(outside, ""))
    new = F.when(F.col("spans").isNull(), text).otherwise(cut)
    return joined.select(*[new.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
