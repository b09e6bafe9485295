"""Column expressions used by the table builders and reports."""

from tellerlake.functions.parsing import (
    blank_to_null,
    int_to_bool,
    lenient_decimal,
    lenient_timestamp,
    lenient_whole_number,
    strict_date,
    strict_decimal,
    strict_timestamp,
    text_to_bool,
    timestamp_from_text,
)
from tellerlake.functions.bands import (
    age_group,
    balance_segment,
    credit_score_segment,
    pending_age_band,
    salary_segment,
)
from tellerlake.functions.calendar import (
    DAY_NAMES,
    MONTH_NAMES,
    date_key,
    day_name,
    iso_day_of_week,
    month_name,
    seconds_of,
)
from tellerlake.functions.codes import (
    OUTFLOW_TYPES,
    INFLOW_TYPES,
    expected_balance_after,
    padded_code,
    name_slug,
    reference_code,
)

__all__ = [
    "blank_to_null", "int_to_bool", "lenient_decimal", "lenient_timestamp",
    "lenient_whole_number", "strict_date", "strict_decimal", "strict_timestamp",
    "text_to_bool", "timestamp_from_text",
    "age_group", "balance_segment", "credit_score_segment", "pending_age_band", "salary_segment",
    "DAY_NAMES", "MONTH_NAMES", "date_key", "day_name", "iso_day_of_week", "month_name", "seconds_of",
    "OUTFLOW_TYPES", "INFLOW_TYPES", "expected_balance_after", "padded_code", "name_slug",
    "reference_code",
]
