"""Text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated Kneser-Ney model of characters with three discounts per
order and language.  Its counts are gathered from all trusted text, and joins between
counts, contexts and lower orders turn them into probabilities.  Tasks write the model in
shards to the shared folder.  Texts are scored against one shard at a time, which the
scoring task reads from there; a document's shares from all shards add up.
Per language, documents above a high quantile of the trusted text's perplexity are
of low quality.  For that quantile, trusted texts are scored by models that have not
seen them.

A gram of up to four UTF-16 units is one 64-bit integer, its last unit lowest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.llm.joins import broadcast_if_short
from airlog.llm.shared_files import create, read
from airlog.llm.storage import stored
from airlog.session import new_work_dir

ORDER = 4
UNIT_BITS = 16
#: Entries of the model that a scoring task holds at once.
SHARD_ENTRIES = 4_000_000
#: Characters whose grams are counted or scored together; bounds the memory of a task.
BLOCK_CHARS = 2_000_000
#: Share of the trusted text of a language that is within the limit.
QUANTILE = 0.995
#: Parts of the trusted text, each scored by a model of the others to find the limit.
FOLDS = 2
#: Standard errors that are added to the quantile, so that a language with few trusted texts does not lose good ones by chance.
STANDARD_ERRORS = 3
#: Characters of average trusted text that are added to every document, so that very short ones are not judged by chance.
PRIOR_CHARS = 100


def _grams(text: str) -> np.ndarray:
    """The gram that ends at each UTF-16 unit of the text; line ends precede the text."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), dtype="<u2").astype(np.uint64)
    size = len(units) - ORDER + 1
    return reduce(lambda gram, k: (gram << np.uint64(UNIT_BITS)) | units[k:k + size], range(1, ORDER), units[:size])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows in blocks of bounded text length."""
    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist() if batch.num_rows < 100 else (r for at in range(0, len(batch), 100) for r in batch.slice(at, 100).to_pylist()):
            held.append(row)
            size += len(row["text"])
            if size > BLOCK_CHARS:
                yield held
                held, size = [], 0
    if held:
        yield held


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        for lang in {row["lang"] for row in block}:
            grams, counts = np.unique(np.concatenate([_grams(r["text"]) for r in block if r["lang"] == lang]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                                             names=["lang", "gram", "seen"])


def _last(units: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * units) - 1))


def _discounts(counts: DataFrame) -> DataFrame:
    """Per language, what is taken off counts of one, two, and three or more."""
    def number(k: int) -> Column:
        return F.greatest(F.count_if(F.col("seen") == k), F.lit(1)).cast("double").alias(f"n{k}")

    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    return counts.groupBy("lang").agg(*map(number, range(1, 5))).select("lang", *[
        F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"))).alias(f"d{k}") for k in (1, 2, 3)])


def train(trusted: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The model of the trusted texts: logarithms of probabilities (``kind`` p) and back-off weights (b).

    Columns: ``lang``, ``kind``, the ``length`` of the gram or context, ``gram``, ``value``,
    and ``unit``, the last unit of the context, by which the model is cut into shards.
    """
    rows = trusted.select(F.coalesce(F.col(lang_column), F.lit("")).alias("lang"), F.col(text_column).alias("text")).where("length(text) > 0")
    counts = {ORDER: stored(rows.mapInArrow(_count_grams, "lang string, gram bigint, seen bigint")
                            .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")), "grams")}
    # Lower orders count the different units that precede a gram, not how often it occurs.
    for length in range(ORDER - 1, 0, -1):
        counts[length] = stored(counts[length + 1].groupBy("lang", _last(length).alias("gram")).agg(F.count(F.lit(1)).alias("seen")), "grams")

    lower = counts[1].groupBy("lang").agg((1 / (F.count(F.lit(1)) + 1)).alias("lower")).withColumn("rest", F.lit(0).cast("bigint"))
    parts = []
    for length in range(1, ORDER + 1):
        off = F.when(F.col("seen") == 1, F.col("d1")).when(F.col("seen") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = (counts[length].join(broadcast_if_short(_discounts(counts[length])), "lang")
                 .select("lang", "gram", "seen", off.alias("off"), F.shiftrightunsigned("gram", UNIT_BITS).alias("context"),
                         _last(length - 1).alias("rest")))
        contexts = grams.groupBy("lang", "context").agg(F.sum("seen").alias("total"), (F.sum("off") / F.sum("seen")).alias("weight"))
        known = stored(grams.join(contexts, ["lang", "context"]).join(lower, ["lang", "rest"])
                       .select("lang", "gram", "context", ((F.col("seen") - F.col("off")) / F.col("total") + F.col("weight") * F.col("lower")).alias("p")),
                       "probabilities")
        unit = F.col("context").bitwiseAND(F.lit((1 << UNIT_BITS) - 1))
        in_every_shard = F.lit(None).cast("bigint")
        parts.append(known.select("lang", F.lit("p").alias("kind"), F.lit(length).alias("length"), "gram", F.log("p").alias("value"),
                                  (unit if length > 1 else in_every_shard).alias("unit")))
        if length == 1:
            contexts = contexts.join(lower, "lang").withColumn("weight", F.col("weight") * F.col("lower"))
        parts.append(contexts.select("lang", F.lit("b").alias("kind"), F.lit(length - 1).alias("length"), F.col("context").alias("gram"),
                                     F.log("weight").alias("value"), (unit if length > 1 else in_every_shard).alias("unit")))
        lower = known.select("lang", F.col("gram").alias("rest"), F.col("p").alias("lower"))
    return stored(reduce(DataFrame.unionByName, parts), "language-model")


def _write_tables(model: DataFrame, shards: int) -> dict[tuple, str]:
    """Write the model below the shared work folder, grams and values sorted by gram; the files' addresses by shard, language, kind and length."""
    folder = new_work_dir(model.sparkSession, "language-model-tables")

    def write(key: tuple, entries: pa.Table) -> pa.Table:
        grams, values = entries["gram"].to_numpy().view(np.uint64), entries["value"].to_numpy()
        order = np.argsort(grams)
        # A repeated attempt of a task writes a file of its own; only the successful one is listed.
        address = f"{folder}/{uuid.uuid4().hex}"
        with create(address) as file:
            file.write(grams[order].tobytes() + values[order].tobytes())
        return pa.table([pa.array([part.as_py()], part.type) for part in key] + [pa.array([address])], names=["shard", "lang", "kind", "length", "address"])

    every = F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))
    entries = model.withColumn("shard", F.explode(F.when(F.col("unit").isNull(), every).otherwise(F.array(F.col("unit") % shards)))).drop("unit")
    files = entries.groupBy("shard", "lang", "kind", "length").applyInArrow(write, "shard bigint, lang string, kind string, length int, address string")
    return {(r.shard, r.lang, r.kind, r.length): r.address for r in stored(files, "language-model-files").collect()}


class Tables(dict):
    """Sorted grams and values by language, kind and length, each read when it is first needed."""

    def __init__(self, addresses: dict[tuple, str]):
        super().__init__()
        self.addresses = addresses

    def __contains__(self, key: object) -> bool:
        return key in self.addresses

    def __missing__(self, key: tuple) -> tuple[np.ndarray, np.ndarray]:
        with read(self.addresses[key]) as file:
            data = file.read()
        self[key] = np.frombuffer(data, np.uint64, len(data) // 16), np.frombuffer(data, np.float64, offset=len(data) // 2)
        return self[key]


class Shard:
    """The part of a model for contexts that end in certain units."""

    def __init__(self, tables: Tables, number: int, shards: int):
        self.tables, self.number, self.shards = tables, np.uint64(number), np.uint64(shards)

    def _look_up(self, lang: str, kind: str, length: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which grams the shard has, and their values, 0 for the others."""
        if (lang, kind, length) not in self.tables:
            return np.zeros(len(grams), dtype=bool), np.zeros(len(grams))
        keys, values = self.tables[lang, kind, length]
        wanted = grams & np.uint64((1 << UNIT_BITS * length) - 1)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        return found, np.where(found, values[at], 0.0)

    def score(self, lang: str, text: str) -> tuple[int, float]:
        """Number of units whose context belongs to the shard, and the sum of their log probabilities."""
        if (lang, "b", 0) not in self.tables:
            return 0, 0.0
        grams = _grams(text)
        if self.shards > 1:
            grams = grams[(grams >> np.uint64(UNIT_BITS)) % np.uint64(1 << UNIT_BITS) % self.shards == self.number]
        size, total = len(grams), 0.0
        for length in range(ORDER, 0, -1):
            found, values = self._look_up(lang, "p", length, grams)
            total += values.sum()
            grams = grams[~found]
            total += self._look_up(lang, "b", length - 1, grams >> np.uint64(UNIT_BITS))[1].sum()
        return size, float(total)


def score(docs: DataFrame, model: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Length and log probability of every text under the model of its language.

    Columns: ``id``, ``lang``, ``text_hash``, ``units`` and ``log_p``.  Rows that repeat id,
    language and text give one row.  Empty and NULL texts, and languages that the model
    lacks, have no units.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"),
                       F.xxhash64(text_column).alias("text_hash"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    shards = max(1, -(-model.count() // SHARD_ENTRIES))
    addresses = _write_tables(model, shards)

    @F.arrow_udf("struct<units:bigint,log_p:double>")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        loaded = None
        for langs, texts in batches:
            units, sums = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
            for number in range(shards):
                if loaded is None or loaded.number != number:
                    loaded = Shard(Tables({tuple(key): address for (shard, *key), address in addresses.items() if shard == number}), number, shards)
                for row, (lang, text) in enumerate(zip(langs, texts)):
                    size, log_p = loaded.score(lang.as_py(), text.as_py())
                    units[row] += size
                    sums[row] += log_p
            yield pa.StructArray.from_arrays([pa.array(units), pa.array(sums)], names=["units", "log_p"])

    parts = rows.select("id", "lang", "text_hash", scored("lang", "text").alias("s")).select("id", "lang", "text_hash", "s.*")
    return parts.groupBy("id", "lang", "text_hash").agg(F.sum("units").alias("units"), F.sum("log_p").alias("log_p"))


def quality(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Perplexity of every document, the limit of its language, and whether it is within it (``good``).

    The model is trained on the documents whose id is in ``trusted_ids``.  Documents
    without text have no perplexity and are good, as are those of a language without
    trusted text.  Rows that repeat id, language and text give one row.
    """
    trusted_ids = broadcast_if_short(trusted_ids.select(F.col(id_column).alias("id")).distinct())
    trusted = docs.join(trusted_ids, F.col(id_column) == F.col("id"), "left_semi")

    def language(left_out: Column) -> Column:
        return F.concat(left_out.cast("string"), F.lit(":"), F.coalesce(F.col(lang_column), F.lit("")))

    # The model of all trusted text and those that leave out a fold are trained together, as if they were of different languages.
    # Copies of a text are in the same fold.
    fold, nothing = F.pmod(F.xxhash64(text_column), F.lit(FOLDS)), F.lit(FOLDS)
    models = F.transform(F.filter(F.sequence(F.lit(0), nothing), lambda left_out: left_out != fold), language)
    model = train(trusted.select(F.explode(models).alias("lang"), F.col(text_column).alias("text")))
    rows = [table.select(F.col(id_column).alias("id"), language(left_out).alias("lang"), F.col(text_column).alias("text"))
            for table, left_out in ((docs, nothing), (trusted, fold))]
    scored = stored(score(rows[0].unionByName(rows[1]), model, "id"), "scores")
    left_out, name = F.substring_index("lang", ":", 1).cast("int"), F.expr("substring(lang, instr(lang, ':') + 1)")
    scores = scored.where(left_out == nothing).withColumn("lang", name)
    unseen = scored.where((left_out != nothing) & (F.col("units") > 0)).withColumn("lang", name)
    means = broadcast_if_short(unseen.groupBy("lang").agg((F.sum("log_p") / F.sum("units")).alias("mean")))
    surprise = -(F.col("log_p") + PRIOR_CHARS * F.col("mean")) / (F.col("units") + PRIOR_CHARS)
    # The standard error of a quantile of normally distributed values.
    error = F.stddev_pop(surprise) * ((1 + NormalDist().inv_cdf(QUANTILE) ** 2 / 2) / F.count(F.lit(1))) ** 0.5
    limits = unseen.join(means, "lang").groupBy("lang").agg(
        F.first("mean").alias("mean"), F.exp(F.percentile_approx(surprise, QUANTILE, 10_000) + STANDARD_ERRORS * error).alias("limit"))
    own = F.when(F.col("units") > 0, F.exp(surprise))
    return scores.join(broadcast_if_short(limits), "lang", "left").select(
        F.col("id").alias(id_column), "lang", "text_hash", own.alias("perplexity"), "limit", F.coalesce(own <= F.col("limit"), F.lit(True)).alias("good"))


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The good rows of ``docs``, all columns unchanged."""
    bad = quality(docs, trusted_ids, id_column, lang_column, text_column).where("NOT good").select(
        F.col(id_column).alias("bad_id"), F.col("text_hash").alias("bad_hash"), F.col("lang").alias("bad_lang"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"))
    return rows.join(broadcast_if_short(bad), F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("hash") == F.col("bad_hash")) & (F.col("lang") == F.col("bad_lang")), "left_anti").select("row.*")
