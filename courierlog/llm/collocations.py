"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Words get 64-bit ids, checked to be unique, so that a phrase is a short row of numbers. Each shard of the
documents counts its phrases in counting quotient filters, which merge range by range across shards and
give exact counts (see ``quotient_filter``). A frequent phrase has frequent parts only: before pairs are
counted, a bitmap of fixed size drops those with a rare word, and before triples, those with a rare pair.
It may let some through, which only costs time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.batches import map_batches
from courierlog.llm.quotient_filter import FILTER_ENTRIES, SPLIT_BITS, count_keys, frequent_slots, may_hold
from courierlog.llm.wordscan import Words, mix, scan_words, word_strings

MIN_COUNT = 10
#: A phrase is dropped if a longer one that holds it occurs at least this often, in percent of its own count.
COVERED_PERCENT = 50
TOP = 2000
BITMAP_BITS = 27

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def _in_pieces(data: np.ndarray) -> tuple[np.ndarray, None]:
    return _WORD[data], None


def _scan(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words with their ids and the number of the text each stands in. Equal words of two languages differ in id."""
    langs = batch.column("lang").dictionary_encode()
    tags = np.array([zlib.crc32(v.encode()) << 32 | zlib.crc32(v.encode(), 1) for v in langs.dictionary.to_pylist()] or [0], dtype=np.uint64)
    tags = tags[langs.indices.to_numpy()] if len(batch) else tags
    for words in scan_words(batch.column("text"), lower=True, split=_in_pieces, seed=seed):
        text = np.repeat(np.arange(words.row0, words.row0 + len(words)), np.diff(words.first))
        yield words, mix(words.hash ^ mix(tags[text])), text


def _vocabulary(docs: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """``id, lang, word, n`` for all words, and the seed with which no frequent word shares its id."""
    def count(seed: int):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words, ids, text in _scan(batch, seed):
                    found, first, n = np.unique(ids, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(text[first])),
                                                      word_strings(words, first).cast(pa.string()), pa.array(n)], names=["id", "lang", "word", "n"])
        return counted

    seed = 0
    while True:
        words = map_batches(docs, count(seed), "id long, lang string, word string, n long")
        words = stored(words.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
        if words.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("n")).where(f"words > 1 and n >= {min_count}").isEmpty():
            return words, seed
        seed += 1


def _phrases(size: int, seed: int, frequent):
    """Keys of the phrases of ``size`` words whose shorter phrases all lie in the bitmap ``frequent``."""
    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words, ids, text in _scan(batch, seed):
            piece = np.cumsum(_BREAK[words.data])[words.start] if len(ids) else ids
            may = np.stack([ids[k:len(ids) - size + 2 + k] for k in range(size - 1)]) if len(ids) >= size else np.zeros((size - 1, 0), np.uint64)
            fine = may_hold(frequent.value, may)
            together = (text[:-1] == text[1:]) & (piece[:-1] == piece[1:])
            first = np.flatnonzero(fine[:-1] & fine[1:])
            for k in range(size - 1):
                first = first[together[first + k]]
            yield np.stack([ids[first + k] for k in range(size)])

    return keys


def _score(a: str, left: str, right: str):
    """1,000,000 a² / (left right), rounded down. The products need more than 64 bits."""
    return F.expr(f"(cast(1000000 as decimal(38, 0)) * {a} * {a}) div (cast({left} as decimal(38, 0)) * {right})")


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` of each language. A language is first thinned in parts, as it may hold most phrases."""
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    thinned = phrases.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    return thinned.drop("place").withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP,
                      bitmap_bits: int = BITMAP_BITS, entries: int = FILTER_ENTRIES, split_bits: int = SPLIT_BITS) -> DataFrame:
    """The ``top`` phrases of every language of ``docs`` (text, lang): ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs without spaces and tabs, A-Z folded; phrases don't run across line ends or the marks
    ``. , ; : ! ?``. ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut (of several, the first), ``n``
    all words of the language. The score is a million times a² / (l r). Phrases seen less than ``min_count`` times
    don't count, nor do those that mostly occur within a longer one. Equal scores rank by ``a``, then by phrase.
    A null text is empty; texts without a language share the language ``und``. Without phrases there are no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    vocabulary, seed = _vocabulary(docs, min_count)
    totals = stored(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")))
    expected = totals.agg(F.sum("n")).first()[0] or 0
    words = stored(vocabulary.where(F.col("n") >= min_count).select("id", "lang", "word", F.col("n").alias("count")))

    def counted(size: int, names: list[str], shorter: DataFrame, shorter_names: list[str]) -> DataFrame:
        frequent = spark.sparkContext.broadcast(frequent_slots(shorter, shorter_names, bitmap_bits))
        return stored(count_keys(docs, _phrases(size, seed, frequent), names, expected, min_count, entries, split_bits).withColumnRenamed("n", "a"))

    pairs = counted(2, ["w1", "w2"], words, ["id"])
    triples = counted(3, ["w1", "w2", "w3"], pairs, ["w1", "w2"])

    def word(k: int) -> DataFrame:
        return small_side(words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("count").alias(f"n{k}"),
                                       *([F.col("lang")] if k == 1 else [])))

    longest = triples.select(F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))).alias("p"))
    longest = longest.groupBy("p.w1", "p.w2").agg(F.max("p.a").alias("longer"))
    two = pairs.join(longest, ["w1", "w2"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")
    two = two.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), _score("a", "n1", "n2").alias("score"))
    three = triples.join(pairs.withColumnRenamed("a", "a12"), ["w1", "w2"]).join(
        pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23")), ["w2", "w3"])
    three = three.join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    cut = F.least(F.struct(_score("a", "n1", "a23").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("a23").alias("r")),
                  F.struct(_score("a", "a12", "n3").alias("score"), F.lit(2).alias("k"), F.col("a12").alias("l"), F.col("n3").alias("r")))
    three = three.withColumn("cut", cut).select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    return _ranked(two.unionByName(three), top).join(small_side(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of the ``documents`` table."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
