"""A lazy view of the warehouse built from the raw extracts.

``Warehouse`` hands out the star's tables as DataFrames derived from the raw
sources.  Nothing is computed until a report runs, so each report is one
Catalyst plan from the Parquet scans to its result, with only the columns it
needs read and its filters pushed into the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans import customers as cust
from tellerlake.plans import feed as feedplan
from tellerlake.plans import star
from tellerlake.sources.raw import RawSource

DEFAULT_AS_OF = dt.date(2026, 1, 1)


class Warehouse:
    """Star tables over one raw source root.

    ``as_of`` fixes the date that ages are computed against (default: today);
    ``loaded_at`` fixes the load time stamped on tables (default: query time).
    """

    def __init__(self, spark: SparkSession, raw: RawSource | str,
                 as_of: dt.date | None = None, loaded_at: dt.datetime | None = None,
                 calendar_start: dt.date = star.CALENDAR_START, calendar_end: dt.date = star.CALENDAR_END):
        self.spark = spark
        self.raw = raw if isinstance(raw, RawSource) else RawSource(spark, raw)
        self.as_of = as_of
        self.loaded_at = loaded_at
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @cached_property
    def channels(self) -> DataFrame:
        return star.dim_channels(self.raw.table("raw_channels"), self.loaded_at)

    @cached_property
    def branches(self) -> DataFrame:
        return star.dim_branches(self.raw.table("raw_branches"), self.loaded_at)

    @cached_property
    def accounts(self) -> DataFrame:
        return star.dim_accounts(self.raw.table("raw_accounts"), self.loaded_at)

    @cached_property
    def calendar(self) -> DataFrame:
        return star.dim_date(self.spark, self.raw.table("raw_holidays"), self.calendar_start, self.calendar_end)

    @cached_property
    def customers(self) -> DataFrame:
        return cust.dim_customers(self.raw.table("raw_customers"), self.as_of, self.loaded_at)

    @cached_property
    def transactions(self) -> DataFrame:
        """Typed transactions without labels.

        Fraud labels hold at most one row per transaction (the fact's key
        check fails the load otherwise), so plans that need no label column
        can skip the label join and still see exactly the fact's rows.
        """
        return star.typed_transactions(self.raw.table("raw_transactions"))

    @cached_property
    def facts(self) -> DataFrame:
        """Typed transactions with labels folded in, plus the booking date."""
        return star.labelled_transactions(self.raw.table("raw_transactions"), self.raw.table("raw_fraud_labels"))

    @cached_property
    def labels(self) -> DataFrame:
        return star.typed_labels(self.raw.table("raw_fraud_labels"))

    @cached_property
    def fraud_facts(self) -> DataFrame:
        """Fact rows with is_fraud true, found without a left join over all transactions."""
        return star.fraud_transactions(self.transactions, self.labels)

    @cached_property
    def fact_table(self) -> DataFrame:
        return star.fact_transaction(self.raw.table("raw_transactions"), self.raw.table("raw_fraud_labels"),
                                     self.loaded_at)

    @cached_property
    def churn(self) -> DataFrame:
        return cust.churn_clean(self.raw.table("raw_churn"), self.loaded_at)

    @cached_property
    def feed(self) -> DataFrame:
        return feedplan.feed_clean(self.raw.table("raw_feed"), self.loaded_at)
