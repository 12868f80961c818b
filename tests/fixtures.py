"""Small hand-built inputs shared by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from courierlog.operators.vocabulary import Vocabulary, with_canonical_status
from courierlog.schema import EVENTS, STATUS_CODES

CODES = [
    ("PendingAssignment", 0, "assignment", False),
    ("Accepted", 1, "assignment", False),
    ("HeadingforPickup", 2, "pickup", False),
    ("ArrivedatPickup", 3, "pickup", False),
    ("PickedUp", 4, "pickup", False),
    ("OutforDelivery", 5, "transit", False),
    ("ArrivedatDoorStep", 6, "transit", False),
    ("Delivered", 7, "outcome", True),
    ("Dropped", 8, "assignment", False),
    ("DelayedatPickup", 9, "pickup", False),
    ("DeliveryFailed", 10, "outcome", False),
    ("ReturningtoStore", 11, "return", False),
    ("Returned", 12, "outcome", True),
    ("Cancelled", 13, "outcome", True),
]

# Six orders: normal delivery (A), dropped and reassigned (B), cancelled before
# assignment (C), across a month end then failed (D), no pickup and delivered twice
# (E), delivered before pending across a month end (F).
GOLDEN_CSV = """\
R1,A,,500001,PendingAssignment,2025-01-10 10:00:00
R1,A,P1,500001,Accepted,2025-01-10 10:02:00
R1,A,P1,500001,HeadingforPickup,2025-01-10 10:03:00
R1,A,P1,500001,ArrivedatPickup,2025-01-10 10:08:00
R1,A,P1,500001,PickedUp,2025-01-10 10:12:00
R1,A,P1,500001,OutforDelivery,2025-01-10 10:13:00
R1,A,P1,500001,ArrivedatDoorStep,2025-01-10 10:27:00
R1,A,P1,500001,Delivered,2025-01-10 10:30:00
R1,B,,500001,PendingAssignment,2025-01-11 12:00:00
R1,B,P1,500001,Accepted,2025-01-11 12:05:00
R1,B,P1,500001,Dropped,2025-01-11 12:06:00
R1,B,,500001,PendingAssignment,2025-01-11 12:07:00
R1,B,P2,500001,Accepted,2025-01-11 12:10:00
R1,B,P2,500001,PickedUp,2025-01-11 12:20:00
R1,B,P2,500001,ArrivedatDoorStep,2025-01-11 12:35:00
R1,B,P2,500001,Delivered,2025-01-11 12:36:40
R1,C,,500002,PendingAssignment,2025-01-12 09:00:00
R1,C,,500002,Cancelled,2025-01-12 09:04:00
R2,D,,500002,PendingAssignment,2025-01-31 23:58:00
R2,D,P3,500002,Accepted,2025-02-01 00:01:00
R2,D,P3,500002,PickedUp,2025-02-01 00:11:00
R2,D,P3,500002,DeliveryFailed,2025-02-01 00:40:00
R2,D,P3,500002,ReturningtoStore,2025-02-01 00:41:00
R2,D,P3,500002,Returned,2025-02-01 01:00:00
R2,E,,500003,PendingAssignment,2025-01-20 08:00:00
R2,E,P3,500003,Accepted,2025-01-20 08:01:00
R2,E,P3,500003,DelayedatPickup,2025-01-20 08:10:00
R2,E,P3,500003,ArrivedatDoorStep,2025-01-20 08:20:00
R2,E,P3,500003,Delivered,2025-01-20 08:25:00
R2,E,P4,500003,Delivered,2025-01-20 08:45:00
R3,F,P4,500003,Delivered,2025-01-31 23:55:00
R3,F,,500003,PendingAssignment,2025-02-01 00:05:00
"""


def parse_rows(text: str):
    rows = []
    for line in text.strip().splitlines():
        r, o, p, pin, s, ts = line.split(",")
        rows.append((r, o, p, int(pin), s, dt.datetime.fromisoformat(ts)))
    return rows


def codes_df(spark):
    return spark.createDataFrame(CODES, STATUS_CODES)


def vocab(spark):
    return Vocabulary.from_table(codes_df(spark))


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def canonical_events(spark, rows):
    return with_canonical_status(events_df(spark, rows), vocab(spark))


def golden_events(spark):
    return canonical_events(spark, parse_rows(GOLDEN_CSV))
