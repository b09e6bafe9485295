"""Banding rules used by the customer and churn tables and by the reports.

Bands follow the warehouse's original CASE chains: a value that is NULL falls
through every test and lands in the last band, unless ``keep_null`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finish(chain: Column, value: Column, last: str, keep_null: bool) -> Column:
    if keep_null:
        return chain.when(value.isNull(), F.lit(None)).otherwise(F.lit(last))
    return chain.otherwise(F.lit(last))


def credit_score_segment(c: str | Column, keep_null: bool = False) -> Column:
    """Under 580 Poor, under 670 Fair, under 740 Good, under 800 Very Good, else Exceptional."""
    v = _col(c)
    chain = (F.when(v < 580, "Poor").when(v < 670, "Fair").when(v < 740, "Good")
             .when(v < 800, "Very Good"))
    return _finish(chain, v, "Exceptional", keep_null)


def salary_segment(c: str | Column, keep_null: bool = False) -> Column:
    """Under 5, 15, 30 and 50 million: Low, Lower Middle, Middle, Upper Middle; else High."""
    v = _col(c)
    chain = (F.when(v < 5_000_000, "Low").when(v < 15_000_000, "Lower Middle")
             .when(v < 30_000_000, "Middle").when(v < 50_000_000, "Upper Middle"))
    return _finish(chain, v, "High", keep_null)


def age_group(c: str | Column, keep_null: bool = False) -> Column:
    """Under 30 Young, 30 to 45 Middle, 46 to 60 Senior (both ends included), else Elder."""
    v = _col(c)
    chain = F.when(v < 30, "Young").when(v.between(30, 45), "Middle").when(v.between(46, 60), "Senior")
    return _finish(chain, v, "Elder", keep_null)


def balance_segment(c: str | Column, keep_null: bool = False) -> Column:
    """Exactly 0 Zero, under 50,000 Low (negatives too), under 100,000 Medium, under 150,000 High, else Very High."""
    v = _col(c)
    chain = (F.when(v == 0, "Zero").when(v < 50_000, "Low").when(v < 100_000, "Medium")
             .when(v < 150_000, "High"))
    return _finish(chain, v, "Very High", keep_null)


def pending_age_band(c: str | Column) -> Column:
    """Age of a pending transaction in days: '0-7' (negatives too), '8-30', '31-90', else '>90'."""
    v = _col(c)
    return F.when(v <= 7, "0-7").when(v <= 30, "8-30").when(v <= 90, "31-90").otherwise(">90")
