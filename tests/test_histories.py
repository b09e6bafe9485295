"""Interest, channel habits, customer versions, fraud features and made-up transactions against plain recomputation."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tellerlake import queries
from tellerlake.plans import account_history, analytics, history
from tellerlake.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tellerlake.sources.raw import RawSource
from tellerlake.sources.store import TableStore

START, END, DAY = dt.date(2023, 1, 1), dt.date(2025, 12, 31), dt.timedelta(days=1)


def rounded(x: Fraction) -> Decimal:
    cents = abs(x) * 100
    whole = int(cents + Fraction(1, 2))
    return (Decimal(whole if x >= 0 else -whole) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_interest_equals_a_walk_over_all_days(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    last = {}
    rows = wh.transactions.where("status = 'SUCCESS'").select("account_id", "transaction_date", "transaction_at", "transaction_id", "balance_after").collect()
    for a, day, *_, balance in sorted(map(tuple, rows)):
        last.setdefault(a, {})[day] = balance
    want = set()
    for a in wh.accounts.collect():
        months, balance = defaultdict(list), None
        for k in range((END - START).days + 1):
            day = START + k * DAY
            balance = last.get(a.account_id, {}).get(day, balance)
            if balance is not None and (a.close_date is None or day < a.close_date):
                months[day.replace(day=1)].append(Fraction(balance))
        for month, held in months.items():
            earned = None if a.interest_rate is None else rounded(sum(max(b, 0) for b in held) * Fraction(a.interest_rate) / 36500)
            want.add((a.account_id, month, a.currency, len(held), rounded(sum(held) / len(held)), earned))
    got = queries.monthly_interest(spark, sf0001).collect()
    assert len(got) == len(want) and {tuple(g) for g in got} == want


def test_interest_is_dealt_to_more_tasks_for_more_accounts(spark, sf0001, monkeypatch):
    wh = Warehouse(spark, sf0001)
    monkeypatch.setattr(analytics, "ACCOUNTS_A_TASK", wh.accounts.count() // 5)
    assert analytics.monthly_interest(wh.transactions, wh.accounts).rdd.getNumPartitions() > 5


def test_channel_habits(spark, sf0001):
    wh = Warehouse(spark, sf0001, as_of=DEFAULT_AS_OF)
    digital = {c.channel_id: c.is_digital for c in wh.channels.collect()}
    lean = defaultdict(list)
    for r in wh.transactions.where("status = 'SUCCESS'").select("customer_id", "channel_id", "transaction_date").collect():
        if r.channel_id in digital:
            lean[r.customer_id, r.transaction_date.year, (r.transaction_date.month - 1) // 3].append(1 if digital[r.channel_id] else -1)
    habit = lambda *key: "IDLE" if key not in lean else {1: "DIGITAL", 0: "MIXED", -1: "PHYSICAL"}[(sum(lean[key]) > 0) - (sum(lean[key]) < 0)]
    quarters = [(y, q) for y in (2023, 2024, 2025) for q in range(4)]
    want = Counter((dt.date(y, 3 * q + 1, 1), habit(c.customer_id, *before), habit(c.customer_id, y, q))
                   for c in wh.customers.select("customer_id").collect() for before, (y, q) in zip(quarters[:-1], quarters[1:], strict=True))
    assert {(r[0], r[1], r[2]): r[3] for r in queries.channel_migration(spark, sf0001).collect()} == want


def test_customer_versions_whole_and_in_pieces(spark, sf0001):
    raw = RawSource(spark, sf0001).table("raw_customers")
    columns = [c for c in raw.columns if c not in ("customer_id", "source_line")]
    want, last = {}, {}
    for r in sorted(raw.where("customer_id is not null").collect(), key=lambda r: r.source_line):
        values = {c: r[c] for c in columns}
        n, before = last.get(r.customer_id, (0, None))
        if values != before:
            if n:
                want[r.customer_id, n][1] = r.source_line
            changed = None if before is None else ",".join(sorted(c for c in columns if values[c] != before[c]))
            want[r.customer_id, n + 1] = [r.source_line, None, changed, *values.values()]
            last[r.customer_id] = (n + 1, values)
    assert max(n for _, n in want) > 1
    lines = raw.agg(F.max("source_line")).first()[0]
    for cuts in ([lines], [lines // 3, lines // 3, 2 * lines // 3, lines]):
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-"))
        for upto in cuts:
            history.load_history(store, raw.where(F.col("source_line") <= upto))
        got = history.customer_history(store).collect()
        assert len(got) == len(want) and {(g[0], g[1]): list(g[2:]) for g in got} == want


@pytest.mark.parametrize("busy_from", [account_history.BUSY, 4, 0])
def test_fraud_features_know_only_the_past(spark, busy_from):
    start = dt.datetime(2025, 3, 1, 12)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    hours = 3600
    rows = [  # made up for the test: id, account, channel, fraud, status, amount, time, flagged
        (1, 1, 1, True, "SUCCESS", Decimal("10.00"), at(0), at(10)),
        (2, 1, 2, False, "FAILED", Decimal("20.00"), at(10), None),               # flagged in this very second: not known yet
        (3, 1, 1, False, "SUCCESS", Decimal("5.00"), at(11), None),
        (4, 1, 2, False, "SUCCESS", Decimal("7.00"), at(11), None),               # same second as the row before
        (5, 1, 3, True, "SUCCESS", None, at(24 * hours), None),                   # the first row is exactly 24 hours old
        (6, 1, 3, False, "SUCCESS", Decimal("1.00"), at(720 * hours + 1), at(0)),  # the first row is a second too old
        (7, 2, None, False, "SUCCESS", Decimal("3.00"), at(11), None),
        (8, None, 1, False, "SUCCESS", Decimal("3.00"), at(11), None),
        (9, None, 1, True, "SUCCESS", Decimal("3.00"), at(12), at(12)),
        (10, 2, 1, True, "FAILED", Decimal("3.00"), None, at(12)),
        (11, 2, 1, False, None, Decimal("3.00"), at(13), None)]
    facts = spark.createDataFrame(rows, "transaction_id bigint, account_id bigint, channel_id bigint, is_fraud boolean, status string, "
                                        "amount decimal(18,2), transaction_at timestamp_ntz, flagged_at timestamp_ntz")
    made = lambda df: {r.transaction_id: tuple(r)[2:] for r in account_history.fraud_training_features(df, busy_from).collect()}
    none = (0, 0, Decimal("0.00"), None, True, 0)
    want = {1: none, 2: (1, 0, Decimal("10.00"), 10, True, 0), 3: (2, 1, Decimal("10.00"), 1, False, 1), 4: (2, 1, Decimal("10.00"), 1, False, 1),
            5: (4, 1, Decimal("22.00"), 24 * hours - 11, True, 1), 6: (0, 0, Decimal("12.00"), 696 * hours + 1, False, 1), 7: none, 8: none, 9: none,
            10: none, 11: (1, 0, Decimal("3.00"), 2, True, 0)}
    assert made(facts) == want
    assert made(facts.limit(0)) == {}
    # Removing all that is dated from some moment on changes nothing for the rows before it.
    cut = F.lit(at(24 * hours))
    past = facts.where(F.col("transaction_at") < cut).withColumn("flagged_at", F.when(F.col("flagged_at") < cut, F.col("flagged_at")))
    assert made(past) == {k: v for k, v in want.items() if k not in (5, 6, 10)}


def test_fraud_features_move_each_transaction_once(spark):
    facts = spark.range(1000).selectExpr(
        "id AS transaction_id", "id % 50 AS account_id", "id % 3 AS channel_id", "false AS is_fraud", "'SUCCESS' AS status",
        "CAST(1 AS decimal(18,2)) AS amount", "timestamp_ntz'2025-03-01' + make_interval(0, 0, 0, id) AS transaction_at",
        "CAST(NULL AS timestamp_ntz) AS flagged_at")
    plan = account_history.fraud_training_features(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort ") == 1 and "Join" not in plan and "Generate" not in plan
