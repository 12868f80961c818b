"""Parse uploaded CSV exports, held one row per line, into typed status events.

Dialect: comma separated; a field wholly enclosed in double quotes loses them and
``""`` inside it stands for one quote; ``\\N`` and the unquoted text ``NULL`` are
NULL; an empty field is ``''`` in text columns and NULL for ``pin_code`` and
``ts``. Line 1 of every upload is a header and is skipped whatever it holds; one
trailing carriage return is removed. Text values stay exactly as written. Known
statuses (equal ignoring case and accents) take their canonical spelling.

Lines that cannot be read are not dropped silently: they come back in a
quarantine with ``upload_id``, ``line_no``, the raw line and a reason
(``blank_line``, ``wrong_field_count``, ``bad_pin_code``, ``bad_ts``).

The parser is one projection of Spark string functions (a tokenizing regular
expression and a few rewrites), so it runs vectorised in the JVM and splits with
the input like any scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlog.operators.vocabulary import Vocabulary
from courierlog.schema import EVENT_COLUMNS

# One field per match of the line with a comma put before it: a comma, then any run of plain
# characters, quoted segments, or an unterminated quote that runs to the end of the line. As every
# match takes a comma, an empty first field counts like any other.
# Possessive runs keep the regex engine from recursing once per character on long lines.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'
TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
PIN_PATTERN = r"^[+-]?[0-9]+\z"

TEXT_FIELDS = ["requestor_id", "order_id", "partner_id"]


def _evaluate_once(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Project ``cols`` behind a one-row generator.

    Catalyst pushes filters through projections by inlining the projected
    expressions, which would re-run the whole parse once per reference. A
    ``Generate`` node (``inline`` of a one-element array) stops that, so each
    line is tokenised and decoded exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def _decode(raw: Column) -> Column:
    """Decoded value of one raw field: quotes removed, NULL markers applied, '' kept."""
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"')
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    is_null = (raw == F.lit("\\N")) | (quoted & (inner == F.lit("\\N"))) | (~quoted & (raw == F.lit("NULL")))
    return F.when(is_null, F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)


UPLOAD_KEYS = ["upload_id", "line_no"]


def parse_lines(lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    """All lines of the uploads but their headers, parsed by ``parse_body``."""
    return parse_body(lines.where(F.col("line_no") != 1), vocab, UPLOAD_KEYS)


def parse_body(body: DataFrame, vocab: Vocabulary, keys: list[str]) -> DataFrame:
    """Parsed lines, with ``reason`` NULL for good ones.

    Columns: ``keys``, which say where a line comes from, line, the six event columns, reason.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    df = body.select(*keys, "line", text.alias("_text"))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_PATTERN), 1)
    # One lambda decodes every field, keeping the generated code small.
    df = _evaluate_once(df, *keys, "line", "_text", F.transform(raw, _decode).alias("_f"))
    names = ["requestor_id", "order_id", "partner_id", "_pin", "_status", "_ts"]
    df = df.select(*keys, "line", "_text", F.size("_f").alias("_n"),
                   *[F.try_element_at(F.col("_f"), F.lit(i + 1)).alias(n) for i, n in enumerate(names)])
    pin_text = F.col("_pin")
    pin_given = pin_text.isNotNull() & (pin_text != "")
    ts_text = F.col("_ts")
    ts_given = ts_text.isNotNull() & (ts_text != "")
    parts = F.regexp_extract_all(ts_text, F.lit(r"[0-9]+"), 0)
    df = df.select(
        *keys, "line", "_text", "_n", "requestor_id", "order_id", "partner_id", "_status",
        pin_given.alias("_pin_given"), ts_given.alias("_ts_given"),
        F.when(pin_given & pin_text.rlike(PIN_PATTERN), F.expr("try_cast(_pin as int)")).alias("pin_code"),
        F.when(ts_given & ts_text.rlike(TS_PATTERN), parts.cast("array<int>")).alias("_parts"),
    )
    p = F.col("_parts")
    ts_value = F.when(
        (p[3] <= 23) & (p[4] <= 59) & (p[5] <= 59),
        F.call_function("try_make_timestamp_ntz", p[0], p[1], p[2], p[3], p[4], p[5]),
    )
    df = df.withColumn("ts", ts_value).drop("_parts")
    status = F.coalesce(vocab.canonical(F.col("_status")), F.col("_status"))
    reason = (
        F.when(F.trim(F.col("_text")) == "", F.lit("blank_line"))
        .when(F.col("_n") != 6, F.lit("wrong_field_count"))
        .when(F.col("_pin_given") & F.col("pin_code").isNull(), F.lit("bad_pin_code"))
        .when(F.col("_ts_given") & F.col("ts").isNull(), F.lit("bad_ts"))
    )
    return _evaluate_once(
        df, *keys, "line", "requestor_id", "order_id", "partner_id",
        "pin_code", status.alias("status"), "ts", reason.alias("reason"),
    )


def good_rows(parsed: DataFrame, keys: list[str] = UPLOAD_KEYS) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keys, *EVENT_COLUMNS)


def quarantined(parsed: DataFrame, keys: list[str] = UPLOAD_KEYS) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "line", "reason")


def csv_event_ingest(lines: DataFrame, vocab: Vocabulary) -> DataFrame:
    return good_rows(parse_lines(lines, vocab))
