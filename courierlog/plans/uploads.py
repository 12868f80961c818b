"""Upload audits: completeness against declared counts, re-sent files, late months."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlog.context import small_side, stored
from courierlog.functions.columns import elapsed_seconds
from courierlog.schema import EVENT_COLUMNS


def upload_completeness_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    received = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("received_lines"))
    j = files.join(received, "upload_id", "left")
    got = F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    d = F.col("declared_lines")
    status = (F.when(d.isNull(), "undeclared").when(got == d, "complete").when(got < d, "short").otherwise("long"))
    return j.select("upload_id", "file_name", "declared_lines", got.alias("received_lines"), status.alias("status"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Per upload: line count and two order-independent 64-bit content hashes.

    Hashes of (line_no, line) are summed as exact decimals, so the fingerprint is
    one partial aggregation and never depends on row order.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line", "line_no").cast("decimal(38,0)")
    return lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"),
        F.sum(F.length("line")).alias("chars"),
    )


def duplicate_upload_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads whose lines repeat an earlier upload exactly, with the original's id.

    Candidates share a content fingerprint; each candidate is then checked against
    its original line by line (a join on ``line_no``), so a hash collision can
    never mark a different file as a copy.
    """
    fp = _fingerprints(lines).join(files.select("upload_id", "received_at"), "upload_id")
    key = ["n_lines", "h1", "h2", "chars"]
    originals = fp.groupBy(*key).agg(
        F.min(F.struct("received_at", "upload_id")).alias("orig"), F.count(F.lit(1)).alias("members"))
    originals = originals.where(F.col("members") >= 2)
    cand = fp.join(originals, key).where(F.col("upload_id") != F.col("orig.upload_id")).select(
        "upload_id", F.col("orig.upload_id").alias("original_upload_id"), "n_lines")
    # Both sides come from the same table: distinct column names keep the join condition two-sided.
    mine = lines.select(F.col("upload_id").alias("u"), F.col("line_no").alias("ln_a"), F.col("line").alias("a"))
    theirs = lines.select(F.col("upload_id").alias("o"), F.col("line_no").alias("ln_b"), F.col("line").alias("b"))
    pairs = cand.join(mine, F.col("upload_id") == F.col("u")).join(
        theirs, (F.col("original_upload_id") == F.col("o")) & (F.col("ln_a") == F.col("ln_b")), "left")
    checked = pairs.groupBy("upload_id", "original_upload_id", "n_lines").agg(
        F.sum(F.when(F.col("b").isNull() | (F.col("a") != F.col("b")), 1).otherwise(0)).alias("diff"))
    return checked.where(F.col("diff") == 0).select(
        "upload_id", "original_upload_id", F.col("n_lines").cast("bigint"))


def late_upload_months(good: DataFrame, files: DataFrame) -> DataFrame:
    rows = good.where(F.col("ts").isNotNull())
    g = rows.groupBy("upload_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.max("ts").alias("max_event_ts"))
    j = g.join(files.select("upload_id", "received_at"), "upload_id")
    lag = F.floor(elapsed_seconds("max_event_ts", "received_at") / F.lit(86400)).cast("int")
    return j.select("upload_id", "year", "month", "n_rows", "max_event_ts", "received_at", lag.alias("lag_days"))


def upload_outcomes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What a checked load does with each upload of either table: ``upload_id, outcome, n_lines``.

    Uploads without a manifest row are 'unlisted' and those with fewer lines than declared 'short'. Of the others,
    re-sent copies are 'duplicate', so that one copy of every text is 'loaded'.
    """
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines"))
    listed = files.select("upload_id", "declared_lines", F.lit(True).alias("listed"))
    n = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    known = stored(counts.join(listed, "upload_id", "full").select(
        "upload_id", n.alias("n_lines"), F.when(F.col("listed").isNull(), "unlisted").when(n < F.col("declared_lines"), "short").alias("held")))
    left = small_side(known.where("held is null").select("upload_id"))
    copies = duplicate_upload_files(files.join(left, "upload_id", "left_semi"), lines.join(left, "upload_id", "left_semi"))
    copies = copies.select("upload_id", F.lit("duplicate").alias("copy"))
    return known.join(copies, "upload_id", "left").select("upload_id", F.coalesce("held", "copy", F.lit("loaded")).alias("outcome"), "n_lines")


def upload_reconciliation(good: DataFrame, log: DataFrame) -> DataFrame:
    """Per upload: rows that the log already holds, additions to known orders, and new rows.

    ``log`` is the loaded log with ``canon``; its statuses are compared in canonical spelling. Equal
    rows are counted before they meet the log, so a row repeated many times is looked up once.
    """
    loaded = log.withColumn("status", F.coalesce("canon", "status")).select(
        *[F.col(c).alias(f"log_{c}") for c in EVENT_COLUMNS]).distinct().withColumn("known", F.lit(True))
    orders = log.where("order_id is not null").select("order_id").distinct().withColumn("known_order", F.lit(True))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"log_{c}")) for c in EVENT_COLUMNS])
    rows = good.groupBy("upload_id", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    kind = F.when(F.col("known"), "known").when(F.col("known_order"), "addition").otherwise("new")
    found = rows.join(loaded, same, "left").join(orders, "order_id", "left").select("upload_id", "n", kind.alias("kind"))

    def total(which: str):
        return F.sum(F.when(F.col("kind") == which, F.col("n")).otherwise(0))

    return found.groupBy("upload_id").agg(F.sum("n").alias("n_rows"), total("known").alias("n_known"),
                                          total("addition").alias("n_additions"), total("new").alias("n_new"))
