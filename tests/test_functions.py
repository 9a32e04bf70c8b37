"""Column expressions on small rows built here, including odd values."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankflow.functions import codes, dates, money, text
from bankflow.functions.keys import hash_key


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_in_three_forms(spark):
    vals = ["2025-03-22", "22/03/2025", "1742601600", "-86400", "86400", "31/02/2025", " 2025-03-22 ", "abc", None,
            "2025-3-22", "99999999999999999999"]
    got = one_col(spark, vals, dates.parse_date)
    d = dt.date
    assert got == [d(2025, 3, 22), d(2025, 3, 22), d(2025, 3, 22), d(1969, 12, 31), d(1970, 1, 2), None,
                   d(2025, 3, 22), None, None, None, None]
    forms = one_col(spark, vals, dates.date_form)
    assert forms == ["ISO", "DMY", "EPOCH", "EPOCH", "EPOCH", "INVALID", "ISO", "INVALID", None, "INVALID", "EPOCH"]


def test_date_formats_can_be_limited(spark):
    got = one_col(spark, ["2025-03-22", "22/03/2025", "1742601600"], lambda c: dates.parse_date(c, ["yyyy-MM-dd"]))
    assert got == [dt.date(2025, 3, 22), None, None]


def test_combine_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 3, 22), "13:45:10"), (dt.date(2025, 3, 22), None), (dt.date(2025, 3, 22), "24:00:00"),
         (None, "10:00:00"), (dt.date(2025, 3, 22), " 01:02:03 ")], "d date, t string")
    got = [r[0] for r in df.select(F.unix_seconds(dates.combine_timestamp(F.col("d"), F.col("t")))).collect()]
    base = int(dt.datetime(2025, 3, 22, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base + 13 * 3600 + 45 * 60 + 10, base, None, None, base + 3723]


def test_money_text(spark):
    got = one_col(spark, [" 349.505 ", "R 1 250.00", "12,50", "", "-5", "1.", "abc", None], money.money_from_text)
    assert got == [Decimal("349.51"), None, None, None, Decimal("-5.00"), None, None, None]


def test_money_tokens(spark):
    lines = ['{"a": 349.505}', '{"a": " 349.505 "}', '{"a": "abc"}', '{"a": true}', '{"a": null}', '{}', '{"a": 1e3}']
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(
        F.from_json("line", "a variant").alias("j"))
    tok = F.col("j.a")
    got = [tuple(r) for r in df.select(money.money_from_token(tok), money.token_outcome(tok),
                                       money.token_is_string(tok)).collect()]
    assert got == [(Decimal("349.51"), "number", False), (Decimal("349.51"), "text_ok", True),
                   (None, "text_failed", True), (None, "text_failed", False), (None, None, False),
                   (None, None, None), (Decimal("1000.00"), "number", False)]


def test_integer_text(spark):
    got = one_col(spark, ["5", " 7 ", "5.5", "high", "", "11", "0", "99999999999", "-3"], money.integer_from_text)
    assert got == [5, 7, None, None, None, 11, 0, None, -3]


def test_currency(spark):
    vals = ["ZAR", "zar", "R", "rands", "710", " ZAR ", "USD", None]
    assert one_col(spark, vals, codes.currency) == ["ZAR"] * 6 + [None, None]
    assert one_col(spark, vals, codes.currency_variant) == [False, True, True, True, True, True, True, False]


def test_province(spark):
    vals = ["Gauteng", "GP", "gauteng ", "KZN", "Kwazulu Natal", "KWAZULU-NATAL", "W. Cape", "WCAPE", "Freestate",
            "north-west", "Atlantis", None, "N. Cape", "E.C."]
    assert one_col(spark, vals, codes.province) == [
        "Gauteng", "Gauteng", "Gauteng", "KwaZulu-Natal", "KwaZulu-Natal", "KwaZulu-Natal", "Western Cape",
        "Western Cape", "Free State", "North West", None, None, "Northern Cape", "Eastern Cape"]


def test_coordinates(spark):
    vals = ["-26.2,28.0", "1", "abc,", "-26.1;28.0", None, " -26.2 , 28.0 ,5", ",5"]
    assert one_col(spark, vals, codes.latitude) == [-26.2, 1.0, None, None, None, -26.2, None]
    assert one_col(spark, vals, codes.longitude) == [28.0, None, None, None, None, 28.0, 5.0]


def test_codes_and_whitespace(spark):
    assert one_col(spark, [" debit ", "Fee", "\tATM"], text.normalize_code) == ["DEBIT", "FEE", "\tATM"]
    assert one_col(spark, ["+27 82\t123 4567", "+27\n821234567"], text.strip_whitespace) == ["+27821234567"] * 2


@pytest.mark.parametrize("dob,calendar,band", [
    (dt.date(2008, 3, 20), 18, "18_24"), (dt.date(2008, 3, 21), 17, "UNDER_18"), (None, None, "UNKNOWN"),
    (dt.date(1960, 1, 1), 66, "65_PLUS"),
])
def test_calendar_age(spark, dob, calendar, band):
    df = spark.createDataFrame([(dob,)], "d date")
    age = dates.age_calendar(F.col("d"), dt.date(2026, 3, 20))
    assert tuple(df.select(age, dates.age_band_calendar(age)).first()) == (calendar, band)


def test_contract_age_bands(spark):
    as_of = dt.date(2026, 3, 20)
    df = spark.createDataFrame([(dt.date(2008, 3, 20),)], "d date")
    assert df.select(dates.age_days(F.col("d"), as_of)).first()[0] == 17
    ages = spark.createDataFrame([(a,) for a in [17, 18, 25, 26, 35, 36, 46, 56, 64, 65, None]], "a bigint")
    got = [r[0] for r in ages.select(dates.age_band_contract(F.col("a"))).collect()]
    assert got == [None, "18-25", "18-25", "26-35", "26-35", "36-45", "46-55", "56-65", "56-65", "65+", None]


def test_hash_key_matches_sha256(spark):
    keys = ["abc", "5cbf95b2-1008-415f-b58f-df5393c81053", "é"]
    got = one_col(spark, keys, hash_key)
    assert got == [int(hashlib.sha256(k.encode()).hexdigest()[:15], 16) for k in keys]


def test_a_line_break_is_no_part_of_a_number_date_or_time(spark):
    row = spark.createDataFrame([("12\n", "12:00:00\n", "2024-01-02\n")], "n string, t string, d string").select(
        money.money_from_text(F.col("n")), money.integer_from_text(F.col("n")), codes.latitude(F.col("n")),
        dates.combine_timestamp(F.lit("2024-01-02").cast("date"), F.col("t")), dates.parse_date(F.col("d"))).first()
    assert list(row) == [None] * 5
