"""The upload CSV dialect, line by line. Every line here is made up for the test."""

import datetime as dt

from courierlog.sources import csv_lines
from tests.fixtures import vocab

LINES = [
    (1, 1, "requestor_id,order_id,partner_id,pin_code,status,ts"),
    (1, 2, "R1,O1,,500001,PendingAssignment,2025-01-10 10:00:00\r"),
    (1, 3, 'R1,O1,"P,1",500001,delivered,2025-01-10 10:30:00'),
    (1, 4, 'R1,O1,"a""b",\\N,Cancélled,'),
    (1, 5, 'NULL,O1,"",500001,"NULL",2025-01-10 10:31:00'),
    (1, 6, ""),
    (1, 7, "R1,O1,P1,500001,Delivered"),
    (1, 8, "R1,O1,P1,50A001,Delivered,2025-01-10 10:30:00"),
    (1, 9, "R1,O1,P1,500001,Delivered,2025-02-30 10:30:00"),
    (1, 10, "R1,O1,P1,500001,Delivered,16/01/2025 12:15"),
    (1, 11, "R1,O1,P1,500001,Delivered ,2025-01-10 10:30:00"),
    (1, 12, "x" * 50000),
    (1, 13, ('"' + "y" * 300 + '",') * 300),
    (1, 14, ",O2,P1,500001,Accepted,2025-01-10 10:00:00"),
    (1, 15, 'R1,O1,"a\rb",500001,Accepted,2025-01-10 10:00:00'),
    (1, 16, "R1,O1,P1,500001,Accepted,\r\r"),
    (1, 17, '"",O2,P1,500001,Accepted,2025-01-10 10:00:00\r'),
    (2, 1, "R9,O9,P9,500009,Accepted,2025-03-01 00:00:00"),
]


def _parse(spark):
    df = spark.createDataFrame(LINES, "upload_id long, line_no int, line string")
    return csv_lines.parse_lines(df, vocab(spark))


def test_good_rows(spark):
    good = {(r["upload_id"], r["line_no"]): tuple(r)[2:] for r in csv_lines.good_rows(_parse(spark)).collect()}
    t = dt.datetime
    assert good == {
        (1, 2): ("R1", "O1", "", 500001, "PendingAssignment", t(2025, 1, 10, 10, 0)),
        (1, 3): ("R1", "O1", "P,1", 500001, "Delivered", t(2025, 1, 10, 10, 30)),
        (1, 4): ("R1", "O1", 'a"b', None, "Cancelled", None),
        (1, 5): (None, "O1", "", 500001, "NULL", t(2025, 1, 10, 10, 31)),
        (1, 14): ("", "O2", "P1", 500001, "Accepted", t(2025, 1, 10, 10, 0)),
        (1, 15): ("R1", "O1", "a\rb", 500001, "Accepted", t(2025, 1, 10, 10, 0)),
        (1, 17): ("", "O2", "P1", 500001, "Accepted", t(2025, 1, 10, 10, 0)),
        (1, 11): ("R1", "O1", "P1", 500001, "Delivered ", t(2025, 1, 10, 10, 30)),
    }


def test_quarantine_reasons(spark):
    bad = {(r["upload_id"], r["line_no"]): r["reason"] for r in csv_lines.quarantined(_parse(spark)).collect()}
    assert bad == {
        (1, 6): "blank_line",
        (1, 7): "wrong_field_count",
        (1, 8): "bad_pin_code",
        (1, 9): "bad_ts",
        (1, 10): "bad_ts",
        (1, 12): "wrong_field_count",
        (1, 13): "wrong_field_count",
        (1, 16): "bad_ts",
    }
