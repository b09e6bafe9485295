"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerlake.functions import (
    age_group, balance_segment, credit_score_segment, int_to_bool, lenient_decimal, lenient_timestamp,
    lenient_whole_number, name_slug, padded_code, pending_age_band, reference_code, salary_segment,
    strict_date, strict_decimal, strict_timestamp, text_to_bool,
)
from tellerlake.plans.customers import completed_years
from tellerlake.plans.star import dim_date


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_decimal_rounds_half_up_and_keeps_blank_as_null(spark):
    got = one_col(spark, ["12.345", "-12.345", "7", "", None, "0.005"], strict_decimal)
    assert got == [Decimal("12.35"), Decimal("-12.35"), Decimal("7.00"), None, None, Decimal("0.01")]


@pytest.mark.parametrize("bad", ["1,234.56", "bad", "1e3", " 12"])
def test_strict_decimal_fails_on_unreadable_text(spark, bad):
    with pytest.raises(Exception, match="unreadable"):
        one_col(spark, [bad], strict_decimal)


def test_strict_date_and_timestamp(spark):
    assert one_col(spark, ["2024-02-29", ""], strict_date) == [dt.date(2024, 2, 29), None]
    assert one_col(spark, ["2023-01-05 10:11:12"], strict_timestamp) == [dt.datetime(2023, 1, 5, 10, 11, 12)]
    for bad in ["2023-1-5", "2023", "2023-02-30"]:
        with pytest.raises(Exception, match="unreadable"):
            one_col(spark, [bad], strict_date)
    with pytest.raises(Exception, match="unreadable"):
        one_col(spark, ["2023-01-05"], strict_timestamp)


def test_lenient_parsers_turn_junk_into_null(spark):
    assert one_col(spark, ["12.5", "-3", "1,234.56", "bad", "", "1e3", None, "12.345"], lenient_decimal) == [
        Decimal("12.50"), Decimal("-3.00"), None, None, None, None, None, Decimal("12.35")]
    assert one_col(spark, ["25.0", "25.5", "x", "n/a", "40000", "1.0", "-2", None],
                   lambda c: lenient_whole_number(c, "smallint")) == [25, None, None, None, None, 1, -2, None]
    assert one_col(spark, ["2023-01-05 10:11:12", "NaN", "2023-01-05", "05/01/2023 10:11",
                           "2023-02-30 10:00:00", "2023-01-05 24:00:00", None], lenient_timestamp) == [
        dt.datetime(2023, 1, 5, 10, 11, 12), None, None, None, None, None, None]


def test_flags(spark):
    assert one_col(spark, ["True", "TRUE", "true", "yes", "False", None, ""], text_to_bool) == [
        True, True, True, False, False, False, False]
    assert one_col(spark, [0, 1, 2, None], int_to_bool, "bigint") == [False, True, True, None]


def test_bands_put_null_in_the_last_band(spark):
    assert one_col(spark, [579, 580, 669, 740, 799, 800, None], credit_score_segment, "int") == [
        "Poor", "Fair", "Fair", "Very Good", "Very Good", "Exceptional", "Exceptional"]
    assert one_col(spark, [4_999_999, 5_000_000, 49_999_999, 50_000_000, None], salary_segment, "bigint") == [
        "Low", "Lower Middle", "Upper Middle", "High", "High"]
    assert one_col(spark, [29, 30, 45, 46, 60, 61, None], age_group, "int") == [
        "Young", "Middle", "Middle", "Senior", "Senior", "Elder", "Elder"]
    assert one_col(spark, ["0", "-5", "49999.99", "50000", "149999.99", "150000", None],
                   lambda c: balance_segment(c.cast("decimal(18,2)"))) == [
        "Zero", "Low", "Low", "Medium", "High", "Very High", "Very High"]
    assert one_col(spark, [-3, 7, 8, 30, 31, 90, 91], pending_age_band, "int") == [
        "0-7", "0-7", "8-30", "8-30", "31-90", "31-90", ">90"]
    assert one_col(spark, [None], lambda c: credit_score_segment(c, keep_null=True), "int") == [None]


def test_codes_and_slug(spark):
    assert one_col(spark, [17, 12345678901], lambda c: padded_code("TRX", c, 10), "bigint") == [
        "TRX0000000017", "TRX12345678901"]
    df = spark.createDataFrame([(dt.date(2023, 1, 5), 17)], "d date, i bigint")
    assert df.select(reference_code("d", "i")).first()[0] == "REF2023010500000017"
    assert one_col(spark, ["Dr. Ana  Maria Élan", "  X "], name_slug) == ["dranamaria", "x"]


def test_completed_years_on_leap_day_birth(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2025, 2, 28)), (dt.date(2000, 2, 29), dt.date(2025, 3, 1))],
                               "b date, a date")
    assert [r[0] for r in df.select(completed_years(F.col("b"), F.col("a"))).collect()] == [24, 25]


def test_calendar(spark):
    holidays = spark.createDataFrame(
        # made-up holidays for the test: one date twice, one outside the span
        [(dt.date(2024, 1, 1), "New Year"), (dt.date(2024, 1, 1), "Other"), (dt.date(2027, 1, 1), "Later")],
        "holiday_date date, holiday_name string")
    cal = {r["full_date"]: r for r in dim_date(spark, holidays).collect()}
    assert len(cal) == 1096
    first = cal[dt.date(2023, 1, 1)]
    assert (first["date_id"], first["week_of_year"], first["day_of_week"], first["day_name"], first["is_weekend"]) == (
        20230101, 52, 7, "Minggu", True)
    assert cal[dt.date(2024, 12, 30)]["week_of_year"] == 1 and cal[dt.date(2024, 12, 30)]["year"] == 2024
    assert cal[dt.date(2024, 1, 1)]["is_holiday"] and not cal[dt.date(2024, 1, 2)]["is_holiday"]
    assert sum(r["is_holiday"] for r in cal.values()) == 1
    assert cal[dt.date(2023, 3, 1)]["month_name"] == "Maret" and cal[dt.date(2023, 3, 1)]["quarter"] == 1


def test_lenient_timestamp_accepts_listed_extra_formats(spark):
    got = one_col(spark, ["2023-01-05 10:11:12", "05/01/2023 10:11", "junk"],
                  lambda c: lenient_timestamp(c, ("dd/MM/yyyy HH:mm",)))
    assert got == [dt.datetime(2023, 1, 5, 10, 11, 12), dt.datetime(2023, 1, 5, 10, 11), None]


def test_velocity_windows_are_fixed_ten_minute_buckets(spark):
    from decimal import Decimal as D

    from tellerlake.plans.analytics import velocity_bursts
    # made-up transactions for the test: five in 10:00-10:09:59, one at 10:10:00, four on another account
    times = ["10:00:00", "10:03:00", "10:05:59", "10:09:00", "10:09:59", "10:10:00"]
    rows = [(i, 1, dt.datetime(2023, 1, 5, *map(int, t.split(":"))), D("1.00"), "SUCCESS") for i, t in enumerate(times)]
    rows += [(100 + i, 2, dt.datetime(2023, 1, 5, 10, i), D("2.00"), "SUCCESS") for i in range(4)]
    rows += [(200, 1, dt.datetime(2023, 1, 5, 10, 1), D("5.00"), "FAILED")]
    df = spark.createDataFrame(rows, "transaction_id bigint, account_id bigint, transaction_at timestamp_ntz, "
                                     "amount decimal(18,2), status string")
    got = [tuple(r) for r in velocity_bursts(df).collect()]
    assert got == [(1, dt.datetime(2023, 1, 5, 10, 0), 5, D("5.00"))]


def test_dormant_accounts_boundary_and_never_used(spark):
    from tellerlake.plans.analytics import dormant_account_detection
    # made-up accounts and transactions for the test
    accounts = spark.createDataFrame(
        [(1, 10, "ACTIVE"), (2, 20, "ACTIVE"), (3, 30, "ACTIVE"), (4, 40, "CLOSED")],
        "account_id bigint, customer_id bigint, status string")
    as_of = dt.date(2026, 1, 1)
    txns = spark.createDataFrame(
        [(1, as_of - dt.timedelta(days=180), "SUCCESS"), (2, as_of - dt.timedelta(days=181), "SUCCESS"),
         (3, as_of - dt.timedelta(days=1), "FAILED"), (4, as_of - dt.timedelta(days=900), "SUCCESS")],
        "account_id bigint, transaction_date date, status string")
    got = {r.account_id: (r.last_success_date, r.days_idle) for r in dormant_account_detection(txns, accounts, as_of).collect()}
    assert got == {2: (as_of - dt.timedelta(days=181), 181), 3: (None, None)}


def test_month_over_month_needs_the_immediately_preceding_month(spark):
    from decimal import Decimal as D

    from tellerlake.plans.analytics import month_over_month_growth
    calendar = dim_date(spark, spark.createDataFrame([], "holiday_date date, holiday_name string"))
    # made-up successful rows for the test: January, February, then April (March missing)
    rows = [(20230110, D("100.00")), (20230215, D("150.00")), (20230401, D("50.00"))]
    facts = spark.createDataFrame([(d, a, "SUCCESS") for d, a in rows], "date_id int, amount decimal(18,2), status string")
    got = [tuple(r) for r in month_over_month_growth(facts, calendar).collect()]
    assert got == [(2023, 1, D("100.00"), None, None), (2023, 2, D("150.00"), D("100.00"), 50.0),
                   (2023, 4, D("50.00"), None, None)]


def test_churn_clean_keeps_first_row_and_rejects_smallint_overflow(spark):
    from decimal import Decimal as D

    from tellerlake.plans.customers import churn_clean
    cols = ("RowNumber bigint, CustomerId bigint, Surname string, CreditScore bigint, Geography string, "
            "Gender string, Age bigint, Tenure bigint, Balance decimal(18,2), NumOfProducts bigint, "
            "HasCrCard bigint, IsActiveMember bigint, EstimatedSalary decimal(18,2), Exited bigint")
    # made-up churn rows for the test: a changed repeat, a NULL id, NULL flags and score
    rows = [(1, 5, "Ana", 600, "Wuge", "Female", 30, 2, D("0.00"), 1, 2, 0, D("10.00"), None),
            (2, 5, "Ana", 700, "wuge", "Female", 31, 3, D("5.00"), 2, 0, 1, D("10.00"), 1),
            (3, None, "X", 500, "Wuge", "Male", 40, 1, D("-1.00"), 1, 1, 1, D("1.00"), 0),
            (4, 6, "Budi", None, "Kosa", None, 61, 0, D("150000.00"), 4, None, 0, D("1.00"), 0)]
    got = {r.customer_id: r for r in churn_clean(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {5, 6}
    a, b = got[5], got[6]
    assert (a.credit_score, a.geography, a.has_cr_card, a.exited, a.balance_segment, a.age_group) == (
        600, "Wuge", True, None, "Zero", "Middle")
    assert (b.credit_score_segment, b.has_cr_card, b.balance_segment, b.age_group) == (
        "Exceptional", None, "Very High", "Elder")
    overflow = [(1, 7, "Cy", 40000, "Wuge", "Male", 30, 1, D("1.00"), 1, 1, 1, D("1.00"), 0)]
    with pytest.raises(Exception, match="smallint"):
        churn_clean(spark.createDataFrame(overflow, cols)).collect()


def test_inactive_accounts_count_rows_after_close(spark):
    from tellerlake.plans.analytics import inactive_account_activity
    # made-up accounts and transactions for the test
    accounts = spark.createDataFrame([(1, "CLOSED", dt.date(2024, 1, 31)), (2, "DORMANT", None), (3, "ACTIVE", None)],
                                     "account_id bigint, status string, close_date date")
    txns = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1)), (1, dt.date(2024, 2, 1)),
                                  (2, dt.date(2024, 5, 1)), (3, dt.date(2024, 5, 1))],
                                 "account_id bigint, transaction_date date")
    got = {r.account_id: (r.transactions, r.transactions_after_close) for r in
           inactive_account_activity(txns, accounts).collect()}
    assert got == {1: (3, 2), 2: (1, 0)}
