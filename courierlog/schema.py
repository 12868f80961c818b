"""Schemas of the input tables and of the published summaries."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = ["requestor_id", "order_id", "partner_id", "pin_code", "status", "ts"]

EVENTS = T.StructType([
    T.StructField("requestor_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("pin_code", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

UPLOAD_FILES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("declared_lines", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

STATUS_CODES = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("status_rank", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_terminal", T.BooleanType()),
])

PIN_AREAS = T.StructType([
    T.StructField("pin_code", T.IntegerType()),
    T.StructField("locality", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "status_events": EVENTS,
    "upload_files": UPLOAD_FILES,
    "upload_lines": UPLOAD_LINES,
    "status_codes": STATUS_CODES,
    "pin_areas": PIN_AREAS,
}

# The fourteen statuses of the delivery funnel, in their listed order, and the
# summary column that counts each of them.
STATUS_COUNT_COLUMNS = [
    ("PendingAssignment", "total_pending_assignment"),
    ("Accepted", "total_accepted"),
    ("HeadingforPickup", "total_heading_for_pickup"),
    ("ArrivedatPickup", "total_arrived_at_pickup"),
    ("PickedUp", "total_picked_up"),
    ("OutforDelivery", "total_out_for_delivery"),
    ("ArrivedatDoorStep", "total_arrived_at_doorstep"),
    ("Delivered", "total_delivered"),
    ("Dropped", "total_dropped"),
    ("DelayedatPickup", "total_delayed_at_pickup"),
    ("DeliveryFailed", "total_delivery_failed"),
    ("ReturningtoStore", "total_returning_to_store"),
    ("Returned", "total_returned"),
    ("Cancelled", "total_cancelled"),
]

PENDING = "PendingAssignment"
ACCEPTED = "Accepted"
PICKED_UP = "PickedUp"
DOORSTEP = "ArrivedatDoorStep"
DELIVERED = "Delivered"
DROPPED = "Dropped"
FAILED = "DeliveryFailed"
RETURNED = "Returned"
CANCELLED = "Cancelled"

# Stage name, summary column of its mean minutes.
STAGE_MEAN_COLUMNS = [
    ("ACCEPT", "time_to_accept"),
    ("PICKUP", "time_to_pickup"),
    ("DOORSTEP", "time_to_arrive_at_doorstep"),
    ("DELIVER", "time_to_deliver"),
]

PARTNER_STATS_COLUMNS = (
    ["pin_code", "partner_id", "month", "year", "total_orders"]
    + [c for _, c in STATUS_COUNT_COLUMNS]
    + [c for _, c in STAGE_MEAN_COLUMNS]
)

REQUESTOR_STATS_COLUMNS = [
    "requestor_id", "month", "year", "total_orders_placed", "total_delivered", "total_cancelled",
    "total_delivery_failed", "cancellation_rate", "failure_rate", "avg_time_to_deliver",
    "most_used_pin", "most_frequent_partner_id",
]

def _table(keys: list[tuple[str, T.DataType]], totals: list[str], means: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in [*keys, *((c, T.LongType()) for c in totals), *means]])


_MONTH = [("month", T.IntegerType()), ("year", T.IntegerType())]

PARTNER_STATS = _table(
    [("pin_code", T.IntegerType()), ("partner_id", T.StringType()), *_MONTH],
    ["total_orders", *(c for _, c in STATUS_COUNT_COLUMNS)],
    [(c, T.DecimalType(10, 2)) for _, c in STAGE_MEAN_COLUMNS])

REQUESTOR_STATS = _table(
    [("requestor_id", T.StringType()), *_MONTH],
    ["total_orders_placed", "total_delivered", "total_cancelled", "total_delivery_failed"],
    [("cancellation_rate", T.DecimalType(5, 2)), ("failure_rate", T.DecimalType(5, 2)), ("avg_time_to_deliver", T.DecimalType(10, 2)),
     ("most_used_pin", T.IntegerType()), ("most_frequent_partner_id", T.StringType())])

# What a column holds in rows written without it. Columns not named here are then NULL.
REQUESTOR_DEFAULTS = {c: 0 for c in ["total_orders_placed", "total_delivered", "total_cancelled", "total_delivery_failed",
                                     "cancellation_rate", "failure_rate"]}
