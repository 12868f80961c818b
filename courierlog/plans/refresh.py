"""Loading uploads into staging and refreshing the summaries, in full or by month.

Full refresh: parse uploads once, quarantine bad lines, append each upload to
staging once, then overwrite both summaries. Every step overwrites what it owns,
so a rerun after a stop at any point yields the same tables.

Incremental refresh: new rows can only change summary rows of the months in which
the orders they touch have events. Those months are found first (a small set,
bounded by the calendar), only the orders with an event in them are re-read
through a semi-join (or the whole log, if most of its months are affected), the affected summary rows are recomputed with the very same
plan as a full build, and only those ``(year, month)`` partitions of the summary
are overwritten. Untouched months are left as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courierlog.context import parts_of, small_side, stored
from courierlog.operators.relational import conform_to_schema
from courierlog.operators.vocabulary import Vocabulary, with_canonical_status
from courierlog.plans import partners, requestors, uploads
from courierlog.schema import EVENT_COLUMNS, PARTNER_STATS, PARTNER_STATS_COLUMNS, REQUESTOR_DEFAULTS, REQUESTOR_STATS, REQUESTOR_STATS_COLUMNS
from courierlog.sources import csv_files, csv_lines, staging

MONTH_KEYS = ["year", "month"]
#: Where the upload stream adds its rows, within a workspace.
STREAMED_UPLOADS = "streamed_uploads/good"


def _event_months(df: DataFrame) -> DataFrame:
    return df.select(F.year("ts").alias("year"), F.month("ts").alias("month")).distinct()


def _with_emptied(rows: DataFrame, months: DataFrame) -> DataFrame:
    """``rows`` and, for each of ``months`` that has none left, one row that holds only the month.

    Overwriting by partition leaves months without rows as they were; such a row replaces what the
    month held. ``Refresher.read`` leaves it out.
    """
    rows = stored(rows)
    emptied = months.where("year is not null and month is not null").join(rows.select("year", "month").distinct(), MONTH_KEYS, "left_anti")
    return rows.unionByName(emptied, allowMissingColumns=True)


def _in_months(df: DataFrame, months: DataFrame, year, month) -> DataFrame:
    m = months.select(F.col("year").alias("_y"), F.col("month").alias("_m"))
    return df.join(m, year.eqNullSafe(F.col("_y")) & month.eqNullSafe(F.col("_m")), "left_semi")


def _most_months(log: DataFrame, months: DataFrame) -> bool:
    """Whether ``months`` are at least half of the log's, so that picking their orders costs more than it saves."""
    return 2 * months.count() >= _event_months(log).count()


def affected_partner_months(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Event months of every order a new row touches, plus the months of new order-less rows."""
    touched = new_rows.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    of_orders = _event_months(log.join(touched, "order_id", "left_semi"))
    loose = _event_months(new_rows.where(F.col("order_id").isNull()))
    return of_orders.unionByName(loose).distinct()


def recompute_partner_months(log_canon: DataFrame, months: DataFrame, semantics: str = "script") -> DataFrame:
    """Partner summary rows of ``months``, computed from only the orders active in them if these are few months."""
    subset = log_canon
    if not _most_months(log_canon, months):
        in_m = _in_months(log_canon, months, F.year("ts"), F.month("ts"))
        orders = in_m.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        subset = log_canon.join(orders, "order_id", "left_semi").unionByName(in_m.where(F.col("order_id").isNull()))
    stats = partners.partner_monthly_stats(subset, semantics)
    return _in_months(stats, months, F.col("year"), F.col("month")).select(*PARTNER_STATS_COLUMNS)


def affected_requestor_months(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Months whose requestor rows can change: every event month of each touched order.

    A fact's month is the month of one of its order's rows, so both the old and
    the new month of a moved order are in the set. Order-less rows form one fact
    per requestor; its months are those of the requestor's order-less rows.
    """
    touched = new_rows.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    of_orders = _event_months(log.join(touched, "order_id", "left_semi"))
    loose_req = new_rows.where(F.col("order_id").isNull()).select("requestor_id").distinct()
    loose = _event_months(log.where(F.col("order_id").isNull()).join(loose_req, "requestor_id", "left_semi"))
    return of_orders.unionByName(loose).distinct()


def quarantined_groups(log_canon: DataFrame) -> DataFrame:
    """Requestor groups without a month: those of orders none of whose rows has a time."""
    untimed = small_side(stored(log_canon.groupBy(F.col("requestor_id").alias("_r"), F.col("order_id").alias("_o")).agg(
        F.count("ts").alias("_n")).where("_n = 0")))
    rows = log_canon.join(untimed, F.col("requestor_id").eqNullSafe(F.col("_r")) & F.col("order_id").eqNullSafe(F.col("_o")), "left_semi")
    return requestors.requestor_statistics_all(requestors.order_facts(rows, parts=parts_of(log_canon))).where(requestors.null_key())


def recompute_requestor_months(log_canon: DataFrame, months: DataFrame) -> DataFrame:
    """Requestor summary rows of ``months``, computed from only the orders active in them if these are few months."""
    subset = log_canon
    if not _most_months(log_canon, months):
        in_m = _in_months(log_canon, months, F.year("ts"), F.month("ts"))
        orders = in_m.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        loose_req = in_m.where(F.col("order_id").isNull()).select("requestor_id").distinct()
        subset = log_canon.join(orders, "order_id", "left_semi").unionByName(
            log_canon.where(F.col("order_id").isNull()).join(loose_req, "requestor_id", "left_semi"))
    parts = parts_of(log_canon)
    rows = requestors.requestor_statistics_all(requestors.order_facts(subset, parts=parts), parts)
    rows = _in_months(rows, months, F.col("year"), F.col("month"))
    return rows.where(~requestors.null_key()).select(*REQUESTOR_STATS_COLUMNS)


class Refresher:
    """Tables of one refresh workspace: parsed uploads, staging, summaries, quarantines."""

    def __init__(self, spark: SparkSession, root: str, base_events: DataFrame, vocab: Vocabulary):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base_events.select(*EVENT_COLUMNS)
        self.vocab = vocab

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def parse_uploads(self, lines: DataFrame, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Parse once (written, so good rows and quarantine come from one pass); return both.

        With ``files`` given, uploads are checked first. What becomes of each is written to
        ``upload_outcomes``, and only lines of those to be loaded are parsed.
        """
        if files is not None:
            outcomes = uploads.upload_outcomes(files, lines)
            staging.overwrite_table(outcomes, self.path("upload_outcomes"))
            loaded = self.upload_outcomes().where("outcome = 'loaded'").select("upload_id")
            lines = lines.join(small_side(loaded), "upload_id", "left_semi")
        parsed = csv_lines.parse_lines(lines, self.vocab)
        staging.overwrite_table(parsed, self.path("parsed_uploads"))
        parsed = self.spark.read.parquet(self.path("parsed_uploads"))
        bad = csv_lines.quarantined(parsed)
        staging.overwrite_table(bad, self.path("upload_quarantine"))
        return csv_lines.good_rows(parsed), self.spark.read.parquet(self.path("upload_quarantine"))

    def upload_outcomes(self) -> DataFrame:
        """What became of each upload of the last checked load."""
        return self.spark.read.schema("upload_id long, outcome string, n_lines long").parquet(self.path("upload_outcomes"))

    def checked_load(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Stage the uploads that pass their checks, rebuild both summaries and report on every upload.

        Each step replaces what it wrote before, so the load can be repeated after a stop at any point.
        """
        good, bad = self.parse_uploads(lines, files)
        log = self.append(good)
        self.full_partner(log)
        self.full_requestor(log)
        parts = [rows.groupBy("upload_id").agg(F.count("*").alias(name)) for rows, name in ((good, "n_loaded"), (bad, "n_rejected"))]
        report = self.upload_outcomes().join(parts[0], "upload_id", "left").join(parts[1], "upload_id", "left")
        return report.select("upload_id", "outcome", "n_lines", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_loaded", "n_rejected")])

    def append(self, good: DataFrame) -> DataFrame:
        """Stage parsed uploads, each once, record the rows of the staging log and return it.

        Opening the log lists a folder for every upload ever staged, so later steps should use the one returned.
        """
        staging.append_uploads(good, self.path("staged_uploads"))
        log = self.staging_log()
        self.record_count("staging", log)
        return log

    def load_csv_files(self, folder: str) -> DataFrame:
        """Replace the loaded events by those of the CSV files in ``folder``; unreadable lines are quarantined."""
        keys = ["source_file"]
        parsed = stored(csv_lines.parse_body(csv_files.read_body_lines(self.spark, folder), self.vocab, keys))
        staging.overwrite_table(csv_lines.quarantined(parsed, keys), self.path("file_quarantine"))
        good = csv_lines.good_rows(parsed, keys)
        staging.overwrite_table(good, self.path("loaded_files"))
        loaded = self.spark.read.schema(good.schema).parquet(self.path("loaded_files"))
        self.record_count("staging", loaded)
        return loaded

    def record_count(self, name: str, table: DataFrame) -> None:
        """Note a table's number of rows in ``row_counts``."""
        staging.overwrite_partitions(staging.row_count(table, name), self.path("row_counts"), ["table_name"])

    def row_counts(self) -> DataFrame:
        """The last recorded number of rows of each table."""
        return self.spark.read.schema("table_name string, n_rows long").parquet(self.path("row_counts")).select("table_name", "n_rows")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, record its number of rows and read it back."""
        staging.overwrite_table(rows, self.path(name))
        table = self.spark.read.schema(rows.schema).parquet(self.path(name))
        self.record_count(name, table)
        return table

    def staging_log(self) -> DataFrame:
        """The loaded log and all uploads. Lines that came as a stream count unless their upload was also loaded as a whole."""
        staged, streamed = (staging.appended_rows(self.spark, self.path(name)) if staging.path_exists(self.spark, self.path(name)) else None
                            for name in ("staged_uploads", STREAMED_UPLOADS))
        if staged is not None and streamed is not None:
            streamed = streamed.join(small_side(staged.select("upload_id").distinct()), "upload_id", "left_anti")
        return reduce(DataFrame.unionByName, [rows.select(*EVENT_COLUMNS) for rows in (self.base, staged, streamed) if rows is not None])

    def staged_rows(self) -> DataFrame:
        return staging.appended_rows(self.spark, self.path("staged_uploads")).select(*EVENT_COLUMNS)

    def canonical(self, df: DataFrame) -> DataFrame:
        return with_canonical_status(df, self.vocab)

    def full_partner(self, log: DataFrame, name: str = "partner_statistics", semantics: str = "script") -> DataFrame:
        """Overwrite the partner summary and record its number of rows."""
        return self._replace_summary(name, partners.partner_monthly_stats(self.canonical(log), semantics), PARTNER_STATS)

    def full_requestor(self, log: DataFrame, name: str = "requestor_statistics", semantics: str = "script") -> DataFrame:
        """Overwrite the requestor summary, quarantine groups without a complete key and record the number of rows."""
        table = self._replace_summary(name, requestors.all_groups(self.canonical(log), semantics), REQUESTOR_STATS, REQUESTOR_DEFAULTS)
        # Groups without a month share one partition of the table, which its readers leave out.
        staging.overwrite_table(self._stored_summary(name, REQUESTOR_STATS).where(requestors.null_key()), self.path(name + "_quarantine"))
        return table

    def _replace_summary(self, name: str, rows: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
        staging.overwrite_table(conform_to_schema(rows, schema, defaults), self.path(name), MONTH_KEYS)
        table = self.read(name, schema.names)
        self.record_count(name, table)
        return table

    def _stored_summary(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def read(self, name: str, columns: list[str]) -> DataFrame:
        """A summary's rows with a complete key; months that a refresh has emptied have none."""
        if "partner_id" in columns:
            return self._stored_summary(name, PARTNER_STATS).where("partner_id is not null").select(*columns)
        return self._stored_summary(name, REQUESTOR_STATS).where(~requestors.null_key()).select(*columns)

    def incremental_partner(self, new_rows: DataFrame, name: str = "partner_statistics") -> DataFrame:
        log = self.staging_log()
        months = stored(affected_partner_months(log, new_rows))
        rows = recompute_partner_months(self.canonical(log), months)
        staging.overwrite_partitions(_with_emptied(rows, months), self.path(name), MONTH_KEYS)
        return self.read(name, PARTNER_STATS_COLUMNS)

    def incremental_requestor(self, new_rows: DataFrame, name: str = "requestor_statistics") -> DataFrame:
        log = self.staging_log()
        months = stored(affected_requestor_months(log, new_rows))
        rows = recompute_requestor_months(self.canonical(log), months)
        staging.overwrite_partitions(_with_emptied(rows, months), self.path(name), MONTH_KEYS)
        staging.overwrite_table(quarantined_groups(self.canonical(log)), self.path(name + "_quarantine"))
        return self.read(name, REQUESTOR_STATS_COLUMNS)


def summary_changes(before: DataFrame, new_rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Rows of the requestor summary over the log ``before`` that ``new_rows`` would add, change or remove.

    A summary row depends on its customer's rows alone, so only customers with new rows are looked at.
    """
    new_rows = stored(new_rows.select(*EVENT_COLUMNS))
    touched = small_side(stored(new_rows.select("requestor_id").distinct()))
    known = before.select(*EVENT_COLUMNS).join(touched, "requestor_id", "left_semi")
    old, new = (requestors.requestor_monthly_stats(with_canonical_status(rows, vocab)).select(
        *requestors.KEYS, F.struct(*REQUESTOR_STATS_COLUMNS[3:]).alias(side)) for rows, side in ((known, "old"), (known.unionByName(new_rows), "new")))
    both = old.join(new, requestors.KEYS, "full")
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in REQUESTOR_STATS_COLUMNS[3:]]),
                         lambda c: c.isNotNull())
    totals = [F.col(f"{side}.{column}").alias(f"{name}_{when}") for name, column in (
        ("orders", "total_orders_placed"), ("delivered", "total_delivered"), ("cancelled", "total_cancelled")) for side, when in (("old", "before"), ("new", "after"))]
    rows = both.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", kind)
    return rows.select(*requestors.KEYS, "change", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"), *totals)


def order_current_status(rows: DataFrame) -> DataFrame:
    """Latest row of each order in event order, and its number of rows.

    Both parts are mergeable aggregates (a ``max`` over the event-order key and a
    count), so the table can be upserted from new rows alone. Rows meet by order first, as a
    task would otherwise sort all that it reads. ``rows`` should be stored or cached, as they are counted.
    """
    timed = rows.where(F.col("order_id").isNotNull() & F.col("ts").isNotNull()).repartition(parts_of(rows), "order_id")
    key = F.struct(
        "ts", "rank", "partner_id", "pin_code", "requestor_id", "status",
        F.coalesce(F.col("canon"), F.col("status")).alias("label"),
    )
    g = timed.groupBy("order_id").agg(F.max(key).alias("last"), F.count(F.lit(1)).alias("n_events"))
    return g.select("order_id", "last", F.col("n_events").cast("bigint"))


def current_status_columns(state: DataFrame) -> DataFrame:
    return state.select(
        "order_id", F.col("last.label").alias("status"), F.col("last.ts").alias("status_ts"),
        F.col("last.partner_id").alias("partner_id"), F.col("last.pin_code").alias("pin_code"),
        F.col("last.requestor_id").alias("requestor_id"), "n_events",
    )


STATUS_CHANGES = """order_id string, last struct<ts timestamp_ntz, rank int, partner_id string, pin_code int,
    requestor_id string, status string, label string>, n_events long"""


class OrderStatusTable:
    """A table of each order's latest status, upserted by sets of new rows.

    Every numbered set is stored as its own result per order, and reading merges them by order. So an
    upsert costs what its rows cost, not what the table does, and a repeated one replaces itself. Every
    ``merge_every`` sets the table is merged into a new base, which keeps reads short.
    """

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 50):
        self.spark, self.root, self.merge_every = spark, root, merge_every

    def started(self) -> bool:
        return staging.path_exists(self.spark, f"{self.root}/base/through=-1")

    def start(self, rows: DataFrame) -> None:
        """Begin with the orders of ``rows``, the sets numbered from 0 to follow."""
        self._write_base(order_current_status(rows), -1)

    def upsert(self, rows: DataFrame, number: int) -> None:
        changes = order_current_status(rows).withColumn("number", F.lit(number))
        staging.overwrite_partitions(changes, f"{self.root}/changes", ["number"])
        if number - self._merged_through() >= self.merge_every:
            self._write_base(self._merged(), number)

    def read(self) -> DataFrame:
        return current_status_columns(self._merged())

    def _write_base(self, orders: DataFrame, through: int) -> None:
        staging.overwrite_partitions(orders.withColumn("through", F.lit(through)), f"{self.root}/base", ["through"])

    def _base(self) -> DataFrame:
        return self.spark.read.schema(f"{STATUS_CHANGES}, through int").parquet(f"{self.root}/base")

    def _merged_through(self) -> int:
        last = self._base().agg(F.max("through")).first()[0]
        return -1 if last is None else last

    def _merged(self) -> DataFrame:
        through = self._merged_through()
        orders = self._base().where(F.col("through") == through).drop("through")
        if staging.path_exists(self.spark, f"{self.root}/changes"):
            changes = self.spark.read.schema(f"{STATUS_CHANGES}, number int").parquet(f"{self.root}/changes")
            orders = orders.unionByName(changes.where(F.col("number") > through).drop("number"))
        return orders.repartition(parts_of(orders), "order_id").groupBy("order_id").agg(F.max("last").alias("last"), F.sum("n_events").alias("n_events"))
