"""Rule-based quality filter: repetition, length, and how well public vocabularies fit a text.

A tokenizer's vocabulary was learned from ordinary writing, so on ordinary writing it needs
few tokens. Three measures per text say how well it fits (its fertility): characters per
token, the share of tokens that hold only part of a character (byte fallback), and the
entropy of the text's tokens. What is ordinary differs by language and length, so each
measure is held against a band learned from all documents of the same language and length
class. Texts far outside a band are rejected. So are texts that the vocabulary fits hardly better
than random characters of the same script; as they don't count towards the bands either, a class
full of them can't set a band of its own.
"""

from __future__ import annotations

import base64
import os
import random
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import stored
from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import Words, expand, scan_words, shingles

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabularies' own tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A band reaches this many interquartile ranges beyond the quartiles, and at least this share of the median.
BAND_RANGES, BAND_SHARE = 4.0, 0.25
#: Characters that random text is made of, for scripts of one, two and three bytes a character: those that need the most tokens.
NOISE_CHARACTERS = (string.ascii_letters + string.digits, "".join(map(chr, range(0x627, 0x64B))), "".join(map(chr, range(0x4E00, 0x9FA6))))
#: Texts with fewer than this many times the characters per token of random text are noise.
NOISE_MARGIN = 1.2
MEASURES = ("chars_per_token", "byte_share", "token_entropy")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and which of its tokens are not whole characters."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    partial = np.zeros(max(ranks.values()) + 1, dtype=bool)
    for token, rank in ranks.items():
        partial[rank] = "�" in token.decode("utf-8", "replace")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), partial


@lru_cache(maxsize=2)
def noise_levels(path: str) -> np.ndarray:
    """Characters per token below which a text is noise, for scripts of one, two and three bytes a character."""
    encoding, _ = load_vocabulary(path)
    draw = random.Random(0)
    words = [["".join(draw.choices(characters, k=20)) for _ in range(500)] for characters in NOISE_CHARACTERS]
    return np.array([NOISE_MARGIN * sum(map(len, ws)) / sum(len(encoding.encode_ordinary(" " + w)) for w in ws) for ws in words])


def _sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Number of set flags between each two cuts."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, words covered by a run of three that occurs more than once in it."""
    runs, first = shingles(words, 3)
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), np.diff(first))
    order = np.lexsort((runs, owner))
    same = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(runs), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    at = at - first[owner[at].astype(np.int64)] + words.first[owner[at].astype(np.int64)]
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(3):
        covered[at + k] = True
    return _sums(covered, words.first)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _fertility(words: Words, encoding: tiktoken.Encoding, partial: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: tokens, tokens that are parts of a character, token entropy in bits. Each distinct word is encoded once."""
    _, index, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    tokens = [encoding.encode_ordinary(" " + raw[a:b].decode("utf-8", "replace"))
              for a, b in zip(words.start[index].tolist(), words.end[index].tolist(), strict=True)]
    length = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = np.fromiter((t for word in tokens for t in word), np.int64, int(length.sum()))
    begin = np.cumsum(length) - length
    size = length[inverse]
    ends = np.concatenate([[0], np.cumsum(size)])
    every = flat[expand(begin[inverse], size)]
    cuts = ends[words.first]
    total = np.diff(cuts)
    keys = np.sort(np.repeat(np.arange(len(words)), total) * len(partial) + every)
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate([start, [len(keys)]]))
    spread = np.bincount(keys[start] // len(partial), weights=count * np.log2(count), minlength=len(words))
    some = np.maximum(total, 1)
    return total, _sums(partial[every], cuts), np.maximum(np.log2(some) - spread / some, 0)


def _measure(path: str | None):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path or SparkFiles.get(VOCABULARY)
        encoding, partial = load_vocabulary(file)
        levels = noise_levels(file)
        for batch in batches:
            for words in scan_words(batch.column("text"), lower=False):
                part = slice(words.row0, words.row0 + len(words))
                whole = (words.data & 0xC0) != 0x80
                filled = np.concatenate([[0], np.cumsum(whole)])
                in_words = np.concatenate([[0], np.cumsum(filled[words.end] - filled[words.start])])
                chars = np.diff(in_words[words.first])
                tokens, pieces, entropy = _fertility(words, encoding, partial)
                raw, cuts = words.data.tobytes(), words.offsets.tolist()
                some = np.maximum(tokens, 1)
                size = np.diff(np.concatenate([[0], np.cumsum(words.end - words.start)])[words.first])
                width = np.clip(np.rint(size / np.maximum(chars, 1)), 1, 3).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part], batch.column("lang")[part], *map(pa.array, (
                        np.diff(words.first), chars, _sums(_SYMBOL[words.data], words.offsets),
                        np.array([_repeated_lines(raw[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], np.int64),
                        _repeated_words(words), tokens, chars / some, pieces / some, entropy, chars / some < levels[width - 1]))],
                    names=["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *MEASURES, "noise"])

    return measure


def apply_quality_rules(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, lang).

    ``vocabulary`` is the path of a rank file that every executor can open; by default the
    file named ``VOCABULARY`` added to the session with ``addFile``. A text fails outright with
    fewer than 50 words, or when over half of its words lie in repeated runs of three. Random
characters are rejected in any language, even where a class holds nothing else. A null or
    empty text has no words and fails. Languages are codes of two or three letters; anything
    else, null included, shares the bands of the language "other".
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.when(F.col("lang").rlike("^[a-z]{2,3}$"), F.col("lang")).otherwise("other").alias("lang"))
    measured = stored(map_batches(rows, _measure(vocabulary), (
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_tokens long, chars_per_token double, byte_share double, token_entropy double, noise boolean")))
    measured = measured.withColumns({
        "length_class": F.floor(F.log2(F.col("n_tokens") + 1)),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})
    quartiles = measured.where("not base_failed and not noise").groupBy("lang", "length_class").agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES])
    edges = []
    for m in MEASURES:
        low, middle, high = (F.col(m)[k] for k in range(3))
        reach = F.greatest(BAND_RANGES * (high - low), BAND_SHARE * middle, F.lit(0.02))
        edges += [(low - reach).alias(f"{m}_from"), (high + reach).alias(f"{m}_to")]
    # At most 18,279 languages of some 40 length classes each, whatever the input's size.
    judged = measured.join(F.broadcast(quartiles.select("lang", "length_class", *edges)), ["lang", "length_class"], "left")
    inside = ~F.col("noise")
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "n_tokens", *MEASURES)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over the ``documents`` table, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    spark.sparkContext.addFile(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
