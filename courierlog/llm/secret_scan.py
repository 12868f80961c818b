"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to a password-like name, access key ids and long hexadecimal
strings. Beyond those, every long string is read through a sliding window. The window's Shannon entropy is kept up to date by how often the character that
enters and the one that leaves occur in it. What counts as random depends on the characters a
string is made of. Strings on the allow-list, such as UUIDs, are no secrets.

All of it is built-in SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Whole strings of 20 characters or more.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Decides cheaply whether a text is looked at more closely.
ANY = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|{ACCESS}|{HEX}|{CANDIDATE}"""
WINDOW = 20
#: Long strings are read in pieces of this many steps of the window.
PIECE = 256
#: Character classes with the least entropy, in bits, of a window that looks random. Plain numbers never do. Strings
#: without a digit that switch to capitals less than five times may be words or names, of which few windows vary so much.
CLASSES = ((r"^[0-9+/_=-]+$", 99.0), (r"^(?!(?:[^A-Z]*+[A-Z]++){5})[A-Za-z+/_=-]+$", 4.1), (r"^[0-9a-fA-F]+$", 3.0), (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.6), (r".", 3.8))
#: UUIDs, and the alphabet or the digits written out.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i:abcdefghij)|0123456789"
KINDS = ("assign", "access", "hex", "entropy")
_SPAN = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of all matches. The text between the matches gives their places."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.cast("bigint").alias("start"), F.lit(kind).alias("kind"), end.cast("bigint").alias("end"), x["hit"].alias("value"))
        return F.struct(end.cast("bigint").alias("at"), F.array_append(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(both, start, step, lambda state: state["spans"])


def _count(text: Column, character: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, character, F.lit("")))


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _piece_stretch(value: Column, least: Column, window: int) -> Column:
    """``random_stretch`` of a string short enough to count in again at every step."""
    def step(state: Column, i: Column) -> Column:
        ahead = F.substring(value, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        leaving = F.substring(value, i - window, F.lit(window + 1))

        def mark(total: Column) -> Column:
            hit = (i >= window) & (F.log2(F.lit(float(window))) - total / window >= least)
            return F.struct(total.alias("total"), F.when(hit & (state["from"] < 0), i - window).otherwise(state["from"]).alias("from"),
                            F.when(hit, i).otherwise(state["to"]).alias("to"))

        entered = _once(_count(ahead, F.substring(value, i, F.lit(1))), lambda n: state["total"] + _weight(n + 1) - _weight(n))
        left = F.when(i > window, _once(_count(leaving, F.substring(value, i - window, F.lit(1))), lambda n: _weight(n - 1) - _weight(n))).otherwise(0.0)
        return _once(entered + left, mark)

    start = F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("from"), F.lit(-1).alias("to"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step)


def random_stretch(value: Column, least: Column, window: int = WINDOW) -> Column:
    """``from, to`` of the part of ``value`` that windows of at least ``least`` bits cover; ``from`` is -1 without one.

    The string is read in pieces that overlap by a window less one character, so that the work grows with its length.
    """
    pieces = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    found = F.transform(pieces, lambda piece, k: _once(_piece_stretch(piece, least, window), lambda part: F.when(
        part["from"] >= 0, F.struct((part["from"] + k * PIECE).alias("from"), (part["to"] + k * PIECE).alias("to")))))
    return _once(F.filter(found, lambda part: part.isNotNull()), lambda parts: F.struct(
        F.coalesce(F.array_min(F.transform(parts, lambda p: p["from"])), F.lit(-1)).alias("from"),
        F.coalesce(F.array_max(F.transform(parts, lambda p: p["to"])), F.lit(-1)).alias("to")))


def _random_strings(text: Column) -> Column:
    """Spans of random stretches in candidate strings that the allow-list doesn't name."""
    def stretch(span: Column) -> Column:
        least = F.coalesce(*[F.when(span["value"].rlike(shape), F.lit(bits)) for shape, bits in CLASSES])
        return _once(_once(least, lambda bits: random_stretch(span["value"], bits)), lambda part: F.struct(
            (span["start"] + part["from"]).alias("start"), span["kind"].alias("kind"), (span["start"] + part["to"]).alias("end"),
            F.when(part["from"] >= 0, span["value"]).alias("value")))

    candidates = F.filter(_matches(text, CANDIDATE, 3), lambda s: ~s["value"].rlike(ALLOWED))
    return F.filter(F.transform(candidates, stretch), lambda s: s["value"].isNotNull())


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added`` for every row of ``docs`` (doc_id, text).

    Both are lists of spans (start, kind, end, value), in order; positions count characters and
    ``end`` is exclusive. ``base`` holds the known shapes and ``added`` random strings outside
    them; ``kind`` counts through ``KINDS``. A null text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("hit", F.col("text").rlike(ANY))
    text, none = F.col("text"), F.array().cast(_SPAN)
    assign = F.filter(_matches(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8)
    base = F.array_sort(F.concat(assign, _matches(text, ACCESS, 1), _matches(text, HEX, 2)))
    found = rows.select("doc_id", F.when(F.col("hit"), base).otherwise(none).alias("base"),
                        F.when(F.col("hit"), _random_strings(text)).otherwise(none).alias("added"))
    fresh = F.filter("added", lambda a: ~F.exists("base", lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"])))
    return found.select("doc_id", "base", fresh.alias("added"))


def _count_kind(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")


def _written(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per row of the ``documents`` table: counts by kind, and all spans as text with a digest of the known shapes."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *map(_count_kind, range(3)), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("base", "added"))).alias("spans"))
