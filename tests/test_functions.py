"""Table-driven tests of the column-cleaning rules.

All input values below are made up for the tests; none is real personal data.
"""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.sql import functions as F

from confluo.functions.dates import parse_timestamps
from confluo.functions.privacy import hash_emails, mask_names, mask_phones, standardize_phones
from confluo.functions.text import (
    loose_flag,
    normalize_emails,
    normalize_gender,
    normalize_names,
    status_code_flag,
    status_word_flag,
    yes_no_flag,
)
from confluo.functions.units import dimensions_from_inches, dimensions_from_mm, weight_to_kg


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


T = dt.datetime


def strict_status(c):
    return status_word_flag(c, strict_default=True)


def japanese_default(c):
    return standardize_phones(c, default_calling_code="81")


DATE_CASES = [
    ("2024-03-05 10:11:12", T(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05T10:11:12", T(2024, 3, 5, 10, 11, 12)),
    ("2024/03/05 10:11", T(2024, 3, 5, 10, 11)),
    ("05-03-2024", T(2024, 3, 5)),
    ("03/05/2024", T(2024, 3, 5)),
    ("25/03/2024", T(2024, 3, 25)),
    ("March  5th 2024", T(2024, 3, 5)),
    ("AUGUST  2ND 2023", T(2023, 8, 2)),
    ("Mar 5, 2024", T(2024, 3, 5)),
    ("2024.03.05", T(2024, 3, 5)),
    ("2024-10-26 20:57:46.968227", T(2024, 10, 26, 20, 57, 46, 968227)),
    ("2024-10-26 20:57:46.5", T(2024, 10, 26, 20, 57, 46, 500000)),
    ("2024-03-13T21:20:33+09:00", T(2024, 3, 13, 12, 20, 33)),
    ("2024-03-13T21:20:33-02:30", T(2024, 3, 13, 23, 50, 33)),
    ("  2024-3-5  ", T(2024, 3, 5)),
    ("1/2/2024 3:04", T(2024, 1, 2, 3, 4)),
    ("31/12/2024 23:59:59", T(2024, 12, 31, 23, 59, 59)),
    ("may 1 2024", T(2024, 5, 1)),
    ("N/A", None),
    ("2024-02-30", None),
    ("13/13/2024", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("2024-03-05\n", None),
    ("2024-03-05 10:11 junk", None),
    ("Sept 5 2024", None),
    ("Augu 5 2024", None),
    ("2024|03|05", None),
]


def test_parse_timestamps(spark):
    got = apply(spark, parse_timestamps, [c for c, _ in DATE_CASES])
    assert got == [w for _, w in DATE_CASES]


def test_parse_timestamps_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("2024-03-05 10:11:12",)], "v string")
        got = df.select(F.unix_micros(parse_timestamps(F.col("v"))).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == int(dt.datetime(2024, 3, 5, 10, 11, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_normalize_emails(spark):
    values = ["  Riko.Minara@Example.COM ", "a@b.c", "a@@b.com", "ab.com", "x@y.com\n", None, "x y@z.com",
              "first+tag@sub.domain.org"]
    want = ["riko.minara@example.com", None, None, None, None, None, None, "first+tag@sub.domain.org"]
    assert apply(spark, normalize_emails, values) == want
    # Cleaning a clean value changes nothing.
    cleaned = [w for w in want if w]
    assert apply(spark, normalize_emails, cleaned) == cleaned


def test_normalize_names(spark):
    values = ["mary-jane o'NEIL", "  élise  dupont ", "   ", None, "やまだ taro", "JOHN"]
    want = ["Mary-jane O'neil", "Élise  Dupont", "", None, "やまだ Taro", "John"]
    assert apply(spark, normalize_names, values) == want
    assert apply(spark, normalize_names, [v.upper() if v else v for v in values]) == want


def test_normalize_gender(spark):
    values = ["M", "male", "FEMALE", "f", "o", "Other", " M", "x", "U", None]
    want = ["Male", "Male", "Female", "Female", "Other", "Other", None, None, None, None]
    assert apply(spark, normalize_gender, values) == want


def test_flags(spark):
    assert apply(spark, yes_no_flag, ["Y", "yes", "N", "no", " y", "maybe", None]) == \
        [True, True, False, False, None, None, None]
    assert apply(spark, status_word_flag, ["ACTIVE", "inactive", "Discontinued", "out_of_stock", None]) == \
        [True, False, False, None, None]
    assert apply(spark, strict_status, ["ACTIVE", "inactive", None, "OUT_OF_STOCK"]) == [True, False, False, False]
    assert apply(spark, status_code_flag, [1, 0, 2, 3, 9, None], "int") == [True, False, False, False, None, None]
    assert apply(spark, loose_flag, ["1", "true", "Y", "0", "no", "10", "nay", None]) == \
        [True, True, True, False, False, None, None, None]


def test_hash_emails(spark):
    digest = hashlib.sha256(b"Jane.Doe@example.com").hexdigest()
    existing = "A" * 64
    values = ["Jane.Doe@example.com", f"\t{existing}\n", existing[:40], "not an email", None, " Jane.Doe@example.com "]
    want = [digest, existing, None, None, None, digest]
    assert apply(spark, hash_emails, values) == want


def test_mask_names(spark):
    values = ["jane", "J***", "k***", "élise", "   ", "", None, "　taro"]
    want = ["J***", "J***", "K***", "É***", None, None, None, "T***"]
    assert apply(spark, mask_names, values) == want
    assert apply(spark, mask_names, want) == want  # masking twice equals masking once


def test_mask_phones(spark):
    values = ["+49-***-***-1234", "+49 30 12345678", "030 123456", " ", "", None, "+XX-***-***-XXXX",
              "+1.555.010.9999"]
    want = ["+49-***-***-1234", "+493-***-***-5678", "+XX-***-***-XXXX", "+XX-***-***-XXXX", None, None,
            "+XX-***-***-XXXX", "+155-***-***-9999"]
    assert apply(spark, mask_phones, values) == want
    assert apply(spark, mask_phones, want) == want


def test_standardize_phones(spark):
    values = ["+81 90-1929-6929", "+81-3-2830-5411", "(415) 555-0123", "+1 415 555 0123", "090-6805-6751",
              "０９０-1234-5678", "+81 090-1234-5678", "n/a", "", None, "1-415-555-0123"]
    want = ["+819019296929", "+81328305411", "+14155550123", "+14155550123", None,
            None, "+819012345678", None, None, None, "+14155550123"]
    assert apply(spark, standardize_phones, values) == want
    assert apply(spark, japanese_default, ["090-6805-6751", "０９０-1234-5678"]) == ["+819068056751", "+819012345678"]


def test_units(spark):
    df = spark.createDataFrame(
        [("155mm x 76mm x 8mm",), ("155 x 76 x 8mm",), ("155MM X 76MM X 8MM",), ("large",), (None,)], "v string")
    rows = df.select(*[c.alias(f"d{i}") for i, c in enumerate(dimensions_from_mm(F.col("v")))]).collect()
    assert [tuple(r) for r in rows] == [(15.5, 7.6, 0.8), (0.8, 0.8, None), (None, None, None),
                                        (None, None, None), (None, None, None)]
    df = spark.createDataFrame([("10 x 2.5 X 1",), ("4x3",)], "v string")
    rows = df.select(*dimensions_from_inches(F.col("v"))).collect()
    assert [tuple(round(x, 4) if x is not None else None for x in r) for r in rows] == \
        [(25.4, 6.35, 2.54), (10.16, 7.62, None)]
    w = spark.createDataFrame([(decimal.Decimal("1605.0"),)], "g decimal(10,1)").select(weight_to_kg(F.col("g"), "g").alias("kg"))
    assert float(w.first().kg) == pytest.approx(1.605)


def test_parse_timestamps_by_name_matches_column_form(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(DATE_CASES)], "i int, v string")
    rows = df.select("i", parse_timestamps("v").alias("a"), parse_timestamps(F.col("v")).alias("b")).orderBy("i")
    got = [(r.a, r.b) for r in rows.collect()]
    assert [a for a, _ in got] == [w for _, w in DATE_CASES]
    assert all(a == b for a, b in got)


def test_standardize_phones_of_all_countries(spark):
    values = ["+41 (0)44 555 01 23", "+47 22 55 01 23", "+91 98765 43210", "+55 11 95555-0123", "+40 21 555 0123",
              "+225 07 55 50 12 34", "+378 0549 555012", "+41 12", "+999 1234567", "+210 1234567"]
    want = ["+41445550123", "+4722550123", "+919876543210", "+5511955550123", "+40215550123",
            "+2250755501234", "+3780549555012", None, None, None]
    assert apply(spark, standardize_phones, values) == want


def test_standardize_phones_by_name_matches_column_form(spark):
    values = ["+81 90-1929-6929", "+81-3-2830-5411", "(415) 555-0123", "+1 415 555 0123", "090-6805-6751",
              "０９０-1234-5678", "+81 090-1234-5678", "n/a", "", None, "1-415-555-0123", "+49 30 1234567",
              "+44 020 7946 0018", "+999 123456", "+41 (0)44 555 01 23", "+225 07 55 50 12 34"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", standardize_phones("v").alias("a"), standardize_phones(F.col("v")).alias("b"),
                     japanese_default("v").alias("c"), japanese_default(F.col("v")).alias("d")).orderBy("i").collect()
    assert all(r.a == r.b and r.c == r.d for r in rows)
    assert rows[0].a == "+819019296929" and rows[4].a is None and rows[4].c == "+819068056751"
