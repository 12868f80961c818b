"""Personal data in texts: entities of fixed shape, and words that give them away.

Removing an e-mail address or a number is not enough where the words around it name the same
person again and again. How much a word reveals of an entity is estimated from the corpus: their
pointwise mutual information over the entity's own information content is 1 when the word
occurs only together with the entity, and 0 when the two are unrelated. Words that reveal more
than ``MAX_DISCLOSURE`` are marked too, wherever they occur. In the sanitised text, the kind of each
marked span stands in its place.

The estimate counts distinct texts over all documents. Words are counted only if they occur near an
entity in enough of them; a bitmap of fixed size, sent to every executor, tells which.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.llm.batches import map_batches
from courierlog.llm.wordscan import scan_words

KINDS = ("email", "ip", "card", "phone", "term")
#: Words this near to an entity, on either side, may reveal it.
CONTEXT_WORDS = 8
#: Distinct texts that must hold a word near the same entity before they count as evidence.
MIN_TEXTS = 3
MAX_DISCLOSURE = 0.8
BITMAP_BITS = 1 << 22
#: Marked spans that are sent to every executor at most, some 40 MB; beyond, texts are shuffled to their spans.
MOST_SENT = 1_000_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: what follows it is the same from any other digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    """An address is a domain after "@" and all the fitting characters before it, back to the last address."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield 0, start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_DOUBLED[v] for v in values[1::2])) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """``kind, start, end`` of all entities, by kind and place. Positions count characters."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


def _name(text: str, span: Span) -> str:
    """An entity's name across documents, however it is written."""
    value = text[span[1]:span[2]]
    return f"{span[0]}:{_NOT_DIGIT.sub('', value) if span[0] in (2, 3) else value.lower()}"


def _near(text: str, spans: list[Span]) -> Iterator[tuple[str, str, int, int]]:
    """Entity, word, start and end for the words around each entity that are no part of one."""
    words = [m.span() for m in _WORD.finditer(text)]
    starts, ends = np.array([w[0] for w in words]), np.array([w[1] for w in words])
    free = np.ones(len(words), dtype=bool)
    touched = [(np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)) for _, a, b in spans]
    for first, last in touched:
        free[first:last] = False
    for span, (first, last) in zip(spans, touched, strict=True):
        name = _name(text, span)
        for i in range(max(0, first - CONTEXT_WORDS), min(len(words), last + CONTEXT_WORDS)):
            if free[i]:
                yield name, text[slice(*words[i])], *words[i]


def _hashes(words: list[str]) -> np.ndarray:
    blocks = [w.hash for w in scan_words(pa.array(words, pa.string()), lower=True)]
    return np.concatenate([*blocks, np.zeros(0, np.uint64)]).view(np.int64)


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
_WORDS = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, near = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            found = find_entities(text)
            around = list(_near(text, found)) if found else []
            terms = _hashes([word for _, word, _, _ in around]).tolist() if around else []
            spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in found])
            near.append([{"entity": e, "term": t, "start": a, "end": b} for (e, _, a, b), t in zip(around, terms, strict=True)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(spans, _SPANS), pa.array(near, _WORDS)],
                                         names=["doc_id", "text_key", "base", "near"])


def _bitmap(terms: DataFrame):
    """A broadcast bitmap that holds the ``terms`` (and some others, which share their bits)."""
    slot = F.pmod(F.col("term"), F.lit(BITMAP_BITS))
    words = terms.groupBy(F.floor(slot / 64).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {BITMAP_BITS}) % 64 as int))")).alias("bits")).collect()
    bitmap = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    for row in words:  # at most BITMAP_BITS / 64 rows
        bitmap[row["at"]] = row["bits"]
    return terms.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool))


def _texts_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, texts``: in how many distinct texts each of the ``terms`` occurs. Each of a text's ``copies`` counts in part."""
    shared = _bitmap(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column("copies").to_numpy()
            for block in scan_words(batch.column("text"), lower=True):
                hit = np.flatnonzero(shared.value[(block.hash & np.uint64(BITMAP_BITS - 1)).astype(np.int64)])
                owner = np.searchsorted(block.first, hit, side="right")
                order = np.lexsort((owner, block.hash[hit]))
                term, owner = block.hash[hit][order], owner[order]
                fresh = np.concatenate([[True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])])[:len(term)]
                row = owner[fresh] - 1 + block.row0
                term, at = np.unique(term[fresh], return_inverse=True)
                texts = np.bincount(at, weights=1 / copies[row], minlength=len(term))
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(texts)], names=["term", "texts"])

    return map_batches(docs.select("copies", "text"), count, "term long, texts double").groupBy("term").agg(F.round(F.sum("texts")).alias("texts"))


def _places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``text_key, term, start, end`` of every occurrence of the ``terms`` (and of some others, which share their bits)."""
    shared = _bitmap(terms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for block in scan_words(batch.column("text"), lower=True):
                hit = np.flatnonzero(shared.value[(block.hash & np.uint64(BITMAP_BITS - 1)).astype(np.int64)])
                owner = np.searchsorted(block.first, hit, side="right") - 1
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                begin = chars[block.offsets[owner]]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (
                    keys[owner + block.row0], block.hash[hit].view(np.int64), chars[block.start[hit]] - begin, chars[block.end[hit]] - begin)],
                    names=["text_key", "term", "start", "end"])

    return map_batches(docs.select("text_key", "text"), find, "text_key long, term long, start long, end long")


def _revealing_words(rows: DataFrame, found: DataFrame, near: DataFrame, together: DataFrame, max_disclosure: float) -> DataFrame:
    """``text_key, revealing``: the places of all words that reveal more than ``max_disclosure`` of an entity, by text."""
    holders = near.select("entity", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("holders"))
    distinct = stored(found.groupBy("text_key").agg(F.count("*").alias("copies")))
    total = float(distinct.count())
    copied = small_side(distinct.where("copies > 1"))
    counted = rows.join(copied, "text_key", "left").select(F.coalesce("copies", F.lit(1)).alias("copies"), "text")
    texts = stored(_texts_with(counted, together.select("term").distinct()))
    known = together.join(texts, "term").join(holders, "entity")
    information = F.log(total / F.col("holders"))
    shared = F.log(total * F.col("both") / (F.col("holders") * F.greatest("texts", "both")))
    revealing = known.where((information > 0) & (shared / information > max_disclosure)).select("term")
    revealing = stored(revealing.distinct())
    marked = _places(rows, revealing).join(small_side(revealing), "term").select(
        "text_key", F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end").alias("span")).distinct()
    return marked.groupBy("text_key").agg(F.array_sort(F.collect_list("span")).alias("revealing"))


def _sanitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, *spans in zip(*(batch.column(c).to_pylist() for c in ("text", "base", "revealing")), strict=True):
            kept, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for part in spans for s in part):
                if start >= at:
                    kept += [text[at:start], f"[{KINDS[kind]}]"]
                at = max(at, end)
            texts.append("".join([*kept, text[at:]]) if kept else text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"), batch.column("revealing"), pa.array(texts, pa.string())],
                                         names=["doc_id", "base", "revealing", "sanitised"])


def find_personal_data(docs: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """``doc_id, base, revealing, sanitised`` for every row of ``docs`` (doc_id, text).

    ``base`` lists the entities (kind, start, end) by kind and place, ``revealing`` the words that
    give them away, by place. ``kind`` counts through ``KINDS``. ``sanitised`` is the text with each
    of them put as its kind in brackets; overlapping ones become the first's. A null text has none and stays null.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    span = "array<struct<kind:int,start:bigint,end:bigint>>"
    found = stored(map_batches(
        rows, _scan, f"doc_id long, text_key long, base {span}, near array<struct<entity:string,term:bigint,start:bigint,end:bigint>>"
    ))
    near = found.select("text_key", F.explode("near").alias("n")).select("text_key", "n.*")
    together = near.select("entity", "term", "text_key").distinct().groupBy("entity", "term").agg(F.count("*").alias("both"))
    together = stored(together.where(F.col("both") >= MIN_TEXTS))
    based = found.where(F.size("base") > 0).groupBy("text_key").agg(F.first("base").alias("base"))
    marked = _revealing_words(rows, found, near, together, max_disclosure)
    none = F.array().cast(span)
    marks = based.join(marked, "text_key", "full").select("text_key", F.coalesce("base", none).alias("base"), F.coalesce("revealing", none).alias("revealing"))
    free = F.filter("revealing", lambda w: ~F.exists("base", lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"])))
    marks = stored(marks.withColumn("revealing", free))
    sent = marks.agg(F.sum(F.size("base") + F.size("revealing") + 1)).first()[0] or 0
    judged = rows.join(F.broadcast(marks) if sent <= MOST_SENT else marks, "text_key", "left").select(
        "doc_id", "text", F.coalesce("base", none).alias("base"), F.coalesce("revealing", none).alias("revealing"))
    return map_batches(judged, _sanitise, f"doc_id long, base {span}, revealing {span}, sanitised string")


def _count_kind(kind: int):
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")


def _written(spans):
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per row of ``documents``: counts by kind, all spans as text with a digest of the entities, and the text without them."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *map(_count_kind, range(4)), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.concat("base", "revealing")).alias("spans"), "sanitised")
