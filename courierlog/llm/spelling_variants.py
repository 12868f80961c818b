"""Group spelling variants: words one edit apart, and the common form each rare one belongs to.

The vocabulary is a finite-state acceptor. Composed with a transducer that makes one edit, and with
the acceptor again, it accepts just the pairs of words that differ by one inserted, deleted or
replaced character. The composition is split by the states it can start its edit from:

1. Words are counted over all texts.
2. Two words of at most ``size`` characters that are one edit apart agree in their first or in their
   last ``size // 2`` characters. So every word joins two partitions by its beginning and two by its
   end (as the longer and as the shorter word of a pair), and no pair is missed.
3. A partition with too many words is narrowed in the same way: what its words don't share yet is
   halved again. When one character is left, a partition holds no more words than the alphabet has letters.
4. Each partition minimises its own acceptor, shares the work between words that end alike, and
   enumerates the pairs that the composition accepts. Only sums per word leave it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import FOLD, Words, scan_words, word_strings

MIN_LENGTH = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
#: One word in this many, by hash, loses a character before words are counted, so that the input holds known misspellings.
TYPO_EVERY = 31
#: Partitions with more words are narrowed.
PARTITION_WORDS = 4000

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def _letters(data: np.ndarray) -> tuple[np.ndarray, None]:
    """A-Z, a-z and U+00C0 to U+00FF, which UTF-8 writes as byte C3 and one more."""
    lead = data == 0xC3
    letter = _ASCII_LETTER[data] | lead
    letter[1:] |= lead[:-1]
    return letter, None


def _checksums(words: Words, ids: list) -> np.ndarray:
    """The CRC-32 of ``<doc_id>:<word>`` for all words at once, one character position after another."""
    seeds = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], dtype=np.uint32)
    state = ~np.repeat(seeds, np.diff(words.first))
    size, alive, k = words.end - words.start, np.arange(len(words.start)), 0
    while len(alive) > 64:
        now = state[alive]
        state[alive] = _CRC[(now ^ FOLD[words.data[words.start[alive] + k]]) & np.uint32(255)] ^ (now >> np.uint32(8))
        k += 1
        alive = alive[size[alive] > k]
    for i in alive.tolist():
        rest = FOLD[words.data[words.start[i] + k:words.end[i]]].tobytes()
        state[i] = ~np.uint32(zlib.crc32(rest, int(~state[i])))
    return ~state


def _count_words(typo_every: int | None, min_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan_words(batch.column("text"), lower=True, split=_letters):
                whole = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                length = whole[words.end] - whole[words.start]
                typo = np.zeros(len(length), dtype=bool)
                if typo_every:
                    crc = _checksums(words, batch.column("doc_id")[words.row0:words.row0 + len(words)].to_pylist())
                    typo = (crc % np.uint32(typo_every) == 0) & (length > min_length)
                    at = np.flatnonzero(typo)
                    drop = (crc[at] % length[at]).tolist()
                    changed = [w[:k] + w[k + 1:] for w, k in zip(word_strings(words, at).to_pylist(), drop, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(changed, pa.string()), pa.array(np.ones(len(at), np.int64))], names=["word", "n"])
                    typo |= crc % np.uint32(typo_every) == 0
                at = np.flatnonzero(~typo & (length >= min_length))
                _, first, n = np.unique(words.hash[at], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([word_strings(words, at[first]).cast(pa.string()), pa.array(n)], names=["word", "n"])

    return count


def count_words(docs: DataFrame, typo_every: int | None = None, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words of at least ``min_length`` letters and ``min_count`` occurrences in ``docs`` (doc_id, text).

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z folded. A null text has none. With
    ``typo_every``, a word in a document whose CRC-32 of ``<doc_id>:<word>`` that number divides
    loses the character at this CRC modulo the word's length. A null id reads as empty there.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = map_batches(rows, _count_words(typo_every, min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def minimal_acceptor(words: list[str]) -> tuple[list[tuple[bool, tuple[tuple[str, int], ...]]], int]:
    """The states of the smallest deterministic acceptor of ``words`` (sorted, distinct), and where it starts.

    A state is whether it accepts and its arcs, each a character and a state of a lower number.
    """
    states, known = [], {}
    path: list[tuple[bool, list]] = [(False, [])]
    last = ""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, arcs = path.pop()
            state = (accepts, tuple(arcs))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], known[state]))

    for word in words:
        shared = 0
        while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
            shared += 1
        settle(shared)
        path.extend((False, []) for _ in word[shared:])
        path[-1] = (True, path[-1][1])
        last = word
    settle(0)
    states.append((path[0][0], tuple(path[0][1])))
    return states, len(states) - 1


def _spell(link: tuple | None) -> str:
    out = []
    while link is not None:
        link, letter = link
        out.append(letter)
    return "".join(reversed(out))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of ``words`` (sorted, distinct) that differ by one edit, each once.

    These are the pairs accepted by the vocabulary composed with a one-edit transducer and itself.
    The edit is placed where the two words first differ, which makes every pair's path unique.
    """
    states, start = minimal_acceptor(words)

    def alike(p: int, q: int, barred: str | None) -> Iterator[str]:
        """Endings that both states accept, but for those that begin with ``barred``."""
        stack = [(p, q, None)]
        while stack:
            p, q, link = stack.pop()
            if states[p][0] and states[q][0]:
                yield _spell(link)
            other = dict(states[q][1])
            stack.extend((to, other[letter], (link, letter)) for letter, to in states[p][1]
                         if letter in other and (link is not None or letter != barred))

    edits, live = [], []  # a state's arcs lead to states of lower numbers, which are ready by then
    for number, (_, arcs) in enumerate(states):
        here = [(a + end, b + end) for i, (a, p) in enumerate(arcs) for b, q in arcs[:i] for end in alike(p, q, None)]
        here += [(a + end, end) for a, p in arcs for end in alike(p, number, a)]
        edits.append(here)
        live.append(bool(here) or any(live[to] for _, to in arcs))
    stack = [(start, None)] if live[start] else []
    while stack:
        number, link = stack.pop()
        if edits[number]:
            head = _spell(link)
            for one, other in edits[number]:
                yield head + one, head + other
        stack.extend((to, (link, letter)) for letter, to in states[number][1] if live[to])


def _partition_pairs(rows: list[tuple]) -> Iterator[tuple[str, int, int, str]]:
    """Per word of a partition: its near words there, and the most frequent one (ties: the smallest) with its count."""
    size, head, tail, most = rows[0][1:5]
    for _, same in groupby(sorted((w[:head], w[len(w) - tail:], w[head:len(w) - tail], w, n) for w, *_, n in rows), key=lambda r: r[:2]):
        part = {r[2]: r[3:] for r in same}  # words whose keys only hash alike fall apart here
        if len(part) < 2:
            continue
        near: dict[str, list] = {}
        for one, other in one_edit_pairs(list(part)):
            if max(len(one), len(other)) == size - head - tail and part[one][0][:most] != part[other][0][:most]:
                for a, b in ((part[one], part[other]), (part[other], part[one])):
                    found = near.setdefault(a[0], [0, 0, ""])
                    found[0] += 1
                    if (-b[1], b[0]) < (-found[1], found[2]) or not found[1]:
                        found[1:] = b[1], b[0]
        for word, found in near.items():
            yield (word, *found)


_NEAR = "word string, n_near long, form_n long, form string"


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_partition_pairs`` over all partitions in a run of batches sorted by ``key``."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])
    names = ["key", "word", "size", "head", "tail", "most", "n"]
    waiting: list[tuple] = []

    def solve(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        out = [pair for _, group in groupby(rows, key=lambda r: r[0]) if len(part := [r[1:] for r in group]) > 1 for pair in _partition_pairs(part)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    for batch in batches:
        if not len(batch):
            continue
        key = batch.column("key").to_numpy()
        same = key[1:] == key[:-1]
        paired = np.concatenate([same, [True]]) | np.concatenate([[True], same])  # alone in its partition: no near word
        rows = waiting + list(zip(*(c.to_pylist() for c in batch.select(names).filter(pa.array(paired)).columns), strict=True))
        cut = len(rows)
        while cut and rows[cut - 1][0] == key[-1]:
            cut -= 1
        yield from solve(rows[:cut])
        waiting = rows[cut:]
    yield from solve(waiting)


def _halved(rows: DataFrame) -> DataFrame:
    """Every row twice: with half of what its partition doesn't share yet taken from the front, and from the back.

    The second row is for pairs that differ in their first ``most`` characters, so that each pair is found once.
    """
    half = F.expr("(size - head - tail) div 2").cast("int")
    front = F.struct((F.col("head") + half).alias("head"), "tail", "most")
    back = F.struct("head", (F.col("tail") + half).alias("tail"), F.least("most", F.col("head") + half).alias("most"))
    rows = rows.select("word", "n", "size", F.explode(F.array(front, back)).alias("to")).select("word", "n", "size", "to.*").where("head < most")
    return rows.withColumn("key", F.expr("xxhash64(size, head, tail, most, left(word, head), right(word, tail))"))


def near_words(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """For words with one: the number of words one edit away, and the most frequent of these (``form``) with its count."""
    size = F.explode(F.array(F.length("word"), F.length("word") + 1))
    open_ = _halved(words.select("word", "n", size.alias("size")).withColumns(
        {"head": F.lit(0), "tail": F.lit(0), "most": F.lit((1 << 31) - 1)}))
    ready = None
    while True:
        open_ = stored(open_)
        large = stored(open_.where("size - head - tail > 1").groupBy("key").count().where(F.col("count") > partition_words).select("key"))
        if large.isEmpty():
            break
        kept = open_.join(small_side(large), "key", "left_anti")
        ready = kept if ready is None else ready.unionByName(kept)
        open_ = _halved(open_.join(small_side(large), "key", "left_semi").drop("key"))
    ready = open_ if ready is None else ready.unionByName(open_)
    found = map_batches(ready.repartition("key").sortWithinPartitions("key"), _near_words, _NEAR)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """``links`` (word, root) followed to the end. Each step is ten times as frequent as the last, so chains are short."""
    while True:
        links = stored(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(small_side(onward), "root", "left_semi").isEmpty():
            return links
        links = links.join(small_side(onward), "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = FORM_RATIO, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """``words`` (word, n; each word once) with ``form, root, n_near, form_n``.

    ``n_near`` counts the words one edit away. The most frequent of them, or of several the first in
    code point order, is the word's ``form`` if it occurs at least ``ratio`` (2 or more) times as often.
    ``root`` is where the forms lead to in the end, or the word itself.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    words = stored(words)
    common = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near_words(words, partition_words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of the ``documents`` table, some of them misspelt on purpose."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_variants(count_words(docs, typo_every=TYPO_EVERY))
