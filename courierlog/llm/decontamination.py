"""Find benchmark items that leaked into training documents.

The items form an inverted index with BM25 weights, scaled so that an item scores 1 against
itself. Every document is read in overlapping passages, and every passage is a query. As in
block-max WAND, upper bounds spare most of the scoring: a passage whose terms' highest
weights can't reach the threshold is done; for the rest, each block of items keeps its
highest weight per term, and only items in blocks that can reach the threshold are scored.
An item that scores enough is confirmed by how much of its question and of its answer the
document holds, as runs of three words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import stored
from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import expand, scan_words, shingles

#: Passages are two chunks long and start at every chunk, so that any run of a chunk's length lies whole in one.
CHUNK = 64
MIN_SCORE = 0.6
MIN_OVERLAP = 0.5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
#: Items of one index, which is sent to every executor: some 20 MB. More items make more indexes, used in turn.
INDEX_ITEMS = 20_000
#: Items longer than a chunk are indexed in equal pieces, so that none is short enough to match at random; an item with more pieces than this counts as several for the index size.
PIECES = 4
PART_WORDS = 8
#: Question and answer where an item is one text: the answer is its last sentence.
_PARTS = r"(?s)^(.*[.!?\n])\s+(\S.*)$"


def _csr(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and count of each key's run in the sorted ``keys``."""
    count = np.bincount(keys, minlength=size)
    return np.cumsum(count) - count, count


class ItemIndex:
    """Inverted index of items given as ``(item_id, question, answer)``."""

    def __init__(self, items: list[tuple[int | None, str, str]]):
        self.ids = pa.array([i for i, _, _ in items], pa.int64())
        self.question, self.answer = (self._runs([item[k] for item in items]) for k in (1, 2))
        whole = pa.array([f"{q} {a}" for _, q, a in items], pa.string())
        terms, pieces, owners = [], [], []
        for words in scan_words(whole, lower=True, trim=True):
            for i in range(len(words)):
                mine = words.hash[words.first[i]:words.first[i + 1]]
                for piece in np.array_split(mine, -(-len(mine) // CHUNK)) if len(mine) else []:
                    terms.append(piece)
                    owners.append(words.row0 + i)
        pieces = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.owner = np.array(owners, dtype=np.int64)
        self.vocabulary, term = np.unique(np.concatenate([*terms, np.zeros(0, np.uint64)]), return_inverse=True)
        n, n_terms = len(terms), len(self.vocabulary)
        posting, tf = np.unique(term.astype(np.int64) * max(n, 1) + pieces, return_counts=True)
        term, piece = posting // max(n, 1), posting % max(n, 1)
        found = np.bincount(term, minlength=n_terms)
        length = np.bincount(pieces, minlength=n)
        weight = np.log(1 + (n - found[term] + 0.5) / (found[term] + 0.5)) * tf * (K1 + 1) / (
            tf + K1 * (1 - B + B * length[piece] / max(length.mean(), 1) if n else 1))
        self.piece, self.weight = piece, weight / np.bincount(piece, weights=weight, minlength=n)[piece]
        self.highest = np.zeros(n_terms)
        np.maximum.at(self.highest, term, self.weight)
        self.n_blocks = n // BLOCK_ITEMS + 1
        entry, start, count = np.unique(term * self.n_blocks + piece // BLOCK_ITEMS, return_index=True, return_counts=True)
        self.entry_block, self.entry_start, self.entry_count = entry % self.n_blocks, start, count
        self.entry_highest = np.maximum.reduceat(self.weight, start) if len(start) else np.zeros(0)
        self.term_start, self.term_count = _csr(entry // self.n_blocks, n_terms)
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[(self.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    @staticmethod
    def _runs(texts: list[str]) -> list[np.ndarray]:
        out = []
        for words in scan_words(pa.array(texts, pa.string()), lower=True, trim=True):
            runs, first = shingles(words, 3)
            out += [np.unique(runs[first[i]:first[i + 1]]) for i in range(len(words))]
        return out

    def terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms of the index, and their numbers."""
        at = np.flatnonzero(self.known[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), max(len(self.vocabulary) - 1, 0))
        same = self.vocabulary[term] == hashes[at]
        return at[same], term[same]

    def search(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, items and scores of at least ``MIN_SCORE``, from the distinct terms of each passage."""
        entries = expand(self.term_start[term], self.term_count[term])
        owner = np.repeat(passage, self.term_count[term])
        cell, inverse = np.unique(owner * self.n_blocks + self.entry_block[entries], return_inverse=True)
        reach = np.bincount(inverse, weights=self.entry_highest[entries], minlength=len(cell))
        alive = reach[inverse] >= MIN_SCORE - 1e-9
        entries, owner = entries[alive], owner[alive]
        postings = expand(self.entry_start[entries], self.entry_count[entries])
        pair, inverse = np.unique(np.repeat(owner, self.entry_count[entries]) * len(self.owner) + self.piece[postings], return_inverse=True)
        score = np.bincount(inverse, weights=self.weight[postings], minlength=len(pair))
        good = score >= MIN_SCORE - 1e-9
        return pair[good] // len(self.owner), self.owner[pair[good] % len(self.owner)], np.minimum(score[good], 1)


def _leaks(index: ItemIndex, column: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
    """Row, item, score, question and answer overlap for each document and item that match."""
    for words in scan_words(column, lower=True, trim=True):
        chunks = -(-np.diff(words.first) // CHUNK)
        first_chunk = np.concatenate([[0], np.cumsum(chunks)])
        at, term = index.terms(words.hash)
        doc = np.searchsorted(words.first, at, side="right") - 1
        chunk = first_chunk[doc] + (at - words.first[doc]) // CHUNK
        bound = np.bincount(chunk, weights=index.highest[term], minlength=first_chunk[-1] + 1)
        last = np.zeros(first_chunk[-1] + 1, dtype=bool)
        last[first_chunk[1:] - 1] = True  # a document's last chunk has no next one
        passage_bound = bound + np.where(last, 0, np.append(bound[1:], 0))
        alive = passage_bound >= MIN_SCORE - 1e-9
        here, before = alive[chunk], (chunk > first_chunk[doc]) & alive[chunk - 1]
        if not (here.any() or before.any()):
            continue
        n_terms = len(index.vocabulary)
        pairs = np.unique(np.concatenate([chunk[here] * n_terms + term[here], (chunk[before] - 1) * n_terms + term[before]]))
        passage, item, score = index.search(pairs // n_terms, pairs % n_terms)
        best: dict[tuple[int, int], float] = {}
        for d, i, s in zip((np.searchsorted(first_chunk, passage, side="right") - 1).tolist(), item.tolist(), score.tolist(), strict=True):
            best[d, i] = max(s, best.get((d, i), 0))
        runs, first = shingles(words, 3) if best else (None, None)
        for (d, i), s in best.items():
            held = runs[first[d]:first[d + 1]]
            question, answer = (float(np.isin(part[i], held).mean()) if len(part[i]) else 1.0 for part in (index.question, index.answer))
            if min(question, answer) >= MIN_OVERLAP:
                yield words.row0 + d, i, s, question, answer


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaked items: ``doc_id, item_id, score, question_overlap, answer_overlap``, one row per document row and item.

    ``items`` holds ``item_id, text`` and may hold ``answer``; without it, an item's last sentence
    is its answer, and an item of one sentence is all question. Null and empty texts match
    nothing; an item without an id is reported without one. Where question or answer has fewer than ``PART_WORDS`` words, too few to be told
    from ordinary text, both are taken as one and ``answer_overlap`` is 1.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    if "answer" in items.columns:
        question, answer = text, F.coalesce(F.col("answer").cast("string"), F.lit(""))
    else:
        split = text.rlike(_PARTS)
        question = F.when(split, F.regexp_extract(text, _PARTS, 1)).otherwise(text)
        answer = F.when(split, F.regexp_extract(text, _PARTS, 2)).otherwise("")
    short = F.least(*[F.size(F.split(F.trim(part), r"\s+")) for part in (question, answer)]) < PART_WORDS
    parts = items.select(F.col("item_id").cast("bigint").alias("item_id"),
                         F.when(short, F.concat_ws(" ", question, answer)).otherwise(question).alias("question"),
                         F.when(short, "").otherwise(answer).alias("answer"))
    parts = stored(parts.where("trim(question) != ''").distinct())
    weight = parts.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.length("question") / (8 * CHUNK * PIECES))))).first()[0] or 0
    indexes = max(1, -(-weight // INDEX_ITEMS))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for k in range(indexes):
        mine = parts.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(indexes)) == k).orderBy("item_id", "question", "answer").collect()
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in mine]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                leaks = list(_leaks(index, batch.column("text"))) if len(index.vocabulary) else []
                row, item, *figures = zip(*leaks, strict=True) if leaks else ((), (), (), (), ())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row, pa.int64())), index.ids.take(pa.array(item, pa.int64())),
                    *[pa.array(f, pa.float64()) for f in figures]],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        leaks = map_batches(rows, search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        leaks = stored(leaks) if indexes > 1 else leaks
        found = leaks if found is None else found.unionByName(leaks)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
