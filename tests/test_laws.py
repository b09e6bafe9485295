"""Relations that must hold between results, whatever the data."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tellerlake import queries
from tellerlake.plans.warehouse import Warehouse


def test_daily_totals_and_gaps_cover_the_calendar(spark, sf001):
    daily = queries.daily_transactions(spark, sf001)
    gaps = queries.calendar_gaps(spark, sf001)
    days = {r[0] for r in daily.select("full_date").collect()}
    empty = {r[0] for r in gaps.select("full_date").collect()}
    assert not days & empty and len(days | empty) == 1096
    wh = Warehouse(spark, sf001)
    in_span = (wh.transactions.where((F.col("status") == "SUCCESS")
                                     & F.col("transaction_date").between("2023-01-01", "2025-12-31")).count())
    assert daily.agg(F.sum("total_volume")).first()[0] == in_span


def test_period_grains_share_grand_totals(spark, sf001):
    totals = defaultdict(lambda: [0, 0])
    for r in queries.period_transactions(spark, sf001).collect():
        totals[r.grain][0] += r.total_volume
        totals[r.grain][1] += r.total_value
    assert totals["day"] == totals["week"] == totals["month"]


def test_rollup_levels_add_up(spark, sf001):
    rows = queries.monthly_branch_rollup(spark, sf001).collect()
    by_level = defaultdict(lambda: [0, 0])
    for r in rows:
        by_level[r.level][0] += r.total_transactions
        by_level[r.level][1] += r.total_value
    assert len([r for r in rows if r.level == 3]) == 1
    assert by_level[0] == by_level[1] == by_level[2] == by_level[3]


def test_reports_share_one_grand_total_without_orphans(spark, sf001):
    count_of = {
        "daily_transactions": "total_volume", "branch_performance": "total_transactions",
        "channel_usage": "total_volume", "digital_trend": "total_transactions",
    }
    got = {name: getattr(queries, name)(spark, sf001).agg(F.sum(col)).first()[0] for name, col in count_of.items()}
    wh = Warehouse(spark, sf001)
    ok = wh.transactions.where(F.col("status") == "SUCCESS")
    known = (ok.join(wh.branches.select("branch_id"), "branch_id", "left_semi")
             .join(wh.channels.select("channel_id"), "channel_id", "left_semi"))
    assert got["branch_performance"] == ok.join(wh.branches.select("branch_id"), "branch_id", "left_semi").count()
    assert got["channel_usage"] == ok.join(wh.channels.select("channel_id"), "channel_id", "left_semi").count()
    assert got["digital_trend"] <= min(got["channel_usage"], got["daily_transactions"])
    assert known.count() >= got["digital_trend"]


def test_churn_dimensions_each_cover_every_customer(spark, sf001):
    rows = queries.churn_rate_by_segment(spark, sf001).collect()
    n = Warehouse(spark, sf001).churn.count()
    per_dim = defaultdict(int)
    for r in rows:
        per_dim[r.dimension] += r.customers
    assert set(per_dim.values()) == {n} and len(per_dim) == 5


def test_cube_grand_total_holds_all_customers(spark, sf001):
    rows = queries.customer_profile_cube(spark, sf001).where("grouping_id = 7").collect()
    assert len(rows) == 1 and rows[0].customers == Warehouse(spark, sf001).customers.count()


def test_feed_counts_add_up(spark, sf001):
    m = queries.feed_load_metrics(spark, sf001).first()
    assert m.rows_read == m.duplicates_removed + m.null_keys_removed + m.rows_loaded
    assert queries.feed_rejected_rows(spark, sf001).count() + m.rows_loaded == m.rows_read


def test_results_do_not_depend_on_the_partition_count(spark, sf001):
    def run():
        return {tuple(r) for r in queries.branch_performance(spark, sf001).collect()} | {
            tuple(r) for r in queries.median_balance_by_product(spark, sf001).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == thirteen
