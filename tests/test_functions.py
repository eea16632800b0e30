"""Column-level rules: whitespace, masking, mobiles, counts, amounts and timestamps."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions.numbers import parse_amount, parse_count
from ordermart.functions.text import (
    WHITESPACE,
    clean_text,
    mask_mobile,
    order_mobile,
    remove_all_whitespace,
    strip_outer,
)
from ordermart.functions.timestamps import with_parsed_timestamp
from ordermart.sources.orders import parse_lines
from tests.conftest import ORDER_LINES


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_set_is_python_isspace():
    every = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(WHITESPACE) == every


def test_strip_and_clean(spark):
    values = ["  a b  ", " x\t", "　y\n", "", None, "z"]
    assert one_col(spark, values, strip_outer) == ["a b", "x", "y", "", None, "z"]
    assert one_col(spark, values, clean_text) == ["a b", "x", "y", "", "", "z"]


def test_strip_removes_every_whitespace_character_at_the_ends_only(spark):
    values = [v for w in WHITESPACE for v in (f"{w}a{w}b", f"a{w}b{w}", f"a{w}b", w)]
    assert one_col(spark, values, strip_outer) == [v.strip() for v in values]


def test_mobile_rules(spark):
    raw = ["12\t3 4", " +91 98 ", None, "0123", " 555 "]
    assert one_col(spark, raw, remove_all_whitespace) == ["1234", "+9198", "", "0123", "555"]
    assert one_col(spark, raw, order_mobile) == ["12\t34", "+9198", "", "0123", "555"]


def test_mask(spark):
    assert one_col(spark, ["+91-12345", "1234", "12", "", None, "Ånvi12345"], mask_mobile) == [
        "XXXXX2345", "1234", "12", "", "", "XXXXX2345",
    ]


def test_counts(spark):
    values = ["+2", " 3 ", "03", "-1", "", None, "2.0", "x", "99999999999", "1_000"]
    got = one_col(spark, values, lambda c: parse_count(strip_outer(c)))
    assert got == [2, 3, 3, -1, 0, 0, None, None, None, None]


def test_amounts(spark):
    values = ["7450", "60.25", "7e3", " 5 ", "", None, "1,250.00", "n/a", "0.005", "-0.005", "1e3", ".5", "nan", "inf",
              "9999999999.99", "9999999999.995"]
    got = one_col(spark, values, lambda c: parse_amount(strip_outer(c)))
    assert got == [Decimal("7450.00"), Decimal("60.25"), Decimal("7000.00"), Decimal("5.00"), Decimal("0.00"),
                   Decimal("0.00"), None, None, Decimal("0.01"), Decimal("-0.01"), Decimal("1000.00"), Decimal("0.50"),
                   None, None, Decimal("9999999999.99"), None]


CASES = [
    ("2025-10-12T09:15:32", datetime(2025, 10, 12, 3, 45, 32), False),
    ("2025-10-12 09:15:32", datetime(2025, 10, 12, 3, 45, 32), False),
    ("2025-10-12T09:15:32+05:30", datetime(2025, 10, 12, 3, 45, 32), True),
    ("2025-10-12T03:45:32Z", datetime(2025, 10, 12, 3, 45, 32), True),
    ("2025-10-12T09:15", datetime(2025, 10, 12, 3, 45), False),
    ("2025-10-12T03:45Z", datetime(2025, 10, 12, 3, 45), True),
    ("  2025-10-12T09:15:32  ", datetime(2025, 10, 12, 3, 45, 32), False),
    ("2025-10-12T09:15:32.1234567-0400", datetime(2025, 10, 12, 13, 15, 32, 123456), True),
    ("2025-10-12T09:15:32.5+0100", datetime(2025, 10, 12, 8, 15, 32, 500000), True),
    ("2025-1-2 3:4:5", datetime(2025, 1, 1, 21, 34, 5), False),
    ("2025-11-01T00:00:00-04:00", datetime(2025, 11, 1, 4, 0), True),
]
FAILURES = ["2025-10-12", "2025", "T09:15:32", "2025-10-12 09:15:32+05:30", "2025-02-30T00:00:00", "", None,
            "12/10/2025 09:15", "2025-10-12T24:00:00", "2025-10-12T09:15:60", "2025-10-12T09:15:32+24:00",
            "2025-10-12t09:15:32", "2025-10-12T09"]


def test_timestamps(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES] + [(f,) for f in FAILURES], "raw string")
    rows = with_parsed_timestamp(df, "raw", "ts", "off").collect()
    got = {r["raw"]: (r["ts"], r["off"]) for r in rows}
    for raw, ts, off in CASES:
        assert got[raw] == (ts, off), raw
    for raw in FAILURES:
        assert got[raw] == (None, None), raw


@pytest.mark.parametrize("zone,text,expected", [
    # The wall time 02:30 does not exist on 2025-03-30 in Berlin: read with the offset before the change.
    ("Europe/Berlin", "2025-03-30T02:30:00", datetime(2025, 3, 30, 1, 30)),
    # 02:30 happens twice on 2025-10-26 in Berlin: the offset before the change (+02:00) applies.
    ("Europe/Berlin", "2025-10-26T02:30:00", datetime(2025, 10, 26, 0, 30)),
])
def test_daylight_saving(spark, zone, text, expected):
    df = spark.createDataFrame([(text,)], "raw string")
    assert with_parsed_timestamp(df, "raw", "ts", None, zone).first()["ts"] == expected


def test_line_parse_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM leaves methods of over 8000 bytes uncompiled."""
    lines = spark.createDataFrame([], ORDER_LINES)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parse_lines(lines.repartition(2)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
