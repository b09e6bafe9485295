"""Customer dimension and churn table builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions import (
    age_group, balance_segment, credit_score_segment, int_to_bool, salary_segment,
    strict_date, text_to_bool,
)
from tellerlake.operators.dedupe import drop_null_keys, first_per_key
from tellerlake.plans.star import load_time

CUSTOMER_COLUMNS = [
    "customer_id", "customer_code", "full_name", "gender", "birth_date", "email", "phone",
    "segment", "job_segment", "city", "province", "registration_date", "branch_id", "is_active",
    "credit_score", "estimated_salary", "age", "credit_score_segment", "salary_segment",
    "etl_loaded_at",
]

# Churn extract header -> snake_case column, in file order.
CHURN_HEADER = {
    "RowNumber": "row_number", "CustomerId": "customer_id", "Surname": "surname",
    "CreditScore": "credit_score", "Geography": "geography", "Gender": "gender", "Age": "age",
    "Tenure": "tenure", "Balance": "balance", "NumOfProducts": "num_of_products",
    "HasCrCard": "has_cr_card", "IsActiveMember": "is_active_member",
    "EstimatedSalary": "estimated_salary", "Exited": "exited",
}


def _as_of(as_of: dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of`` (29 February birthdays complete on 1 March)."""
    return F.timestamp_diff("YEAR", birth.cast("timestamp_ntz"), as_of.cast("timestamp_ntz"))


def dim_customers(raw_customers: DataFrame, as_of: dt.date | None = None,
                  loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per customer_id: the first in extract order, typed, with age and bands."""
    keyed = drop_null_keys(raw_customers, ["customer_id"])
    first = first_per_key(keyed, ["customer_id"], "source_line")
    birth = strict_date("birth_date", "birth_date")
    return first.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "customer_code", "full_name", "gender",
        birth.alias("birth_date"),
        "email", "phone", "segment", "job_segment", "city", "province",
        strict_date("registration_date", "registration_date").alias("registration_date"),
        F.col("branch_id").cast("bigint").alias("branch_id"),
        text_to_bool("is_active").alias("is_active"),
        F.col("credit_score").cast("smallint").alias("credit_score"),
        F.col("estimated_salary").cast("decimal(18,2)").alias("estimated_salary"),
        completed_years(birth, _as_of(as_of)).cast("smallint").alias("age"),
        credit_score_segment("credit_score").alias("credit_score_segment"),
        salary_segment("estimated_salary").alias("salary_segment"),
        load_time(loaded_at).alias("etl_loaded_at"),
    )


def churn_clean(raw_churn: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per churn customer: snake_case headers, boolean flags, age, balance and credit bands.

    The smallest RowNumber wins among rows sharing a CustomerId.  Numbers are
    narrowed to smallint with a checked cast, so an out-of-range value fails.
    """
    renamed = raw_churn.withColumnsRenamed(CHURN_HEADER)
    keyed = drop_null_keys(renamed, ["customer_id"])
    first = first_per_key(keyed, ["customer_id"], "row_number")

    def small(c: str) -> Column:
        v = F.col(c)
        return (F.when(v.isNotNull() & ~v.between(-32768, 32767),
                       F.raise_error(F.concat(F.lit(f"{c} outside smallint: "), v.cast("string"))))
                .otherwise(v.cast("smallint")))

    return first.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "surname",
        small("credit_score").alias("credit_score"),
        "geography", "gender",
        small("age").alias("age"),
        small("tenure").alias("tenure"),
        F.col("balance").cast("decimal(18,2)").alias("balance"),
        small("num_of_products").alias("num_of_products"),
        int_to_bool("has_cr_card").alias("has_cr_card"),
        int_to_bool("is_active_member").alias("is_active_member"),
        F.col("estimated_salary").cast("decimal(18,2)").alias("estimated_salary"),
        int_to_bool("exited").alias("exited"),
        age_group("age").alias("age_group"),
        balance_segment("balance").alias("balance_segment"),
        credit_score_segment("credit_score").alias("credit_score_segment"),
        load_time(loaded_at).alias("etl_loaded_at"),
    )
