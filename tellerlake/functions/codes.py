"""Business codes, name slugs and the balance rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that take money out of the account; every other type adds.
OUTFLOW_TYPES = ["DEBIT", "TRANSFER_OUT", "TARIK_TUNAI", "PEMBAYARAN"]
# Transaction types counted as inflow in the monthly net-flow report; every other type is an outflow.
INFLOW_TYPES = ["KREDIT", "TRANSFER_IN", "SETOR_TUNAI"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_code(prefix: str, id_col: str | Column, width: int) -> Column:
    """prefix + id zero-padded to at least ``width`` digits; longer ids are kept whole."""
    return F.format_string(f"{prefix}%0{width}d", _col(id_col))


def reference_code(date_col: str | Column, id_col: str | Column, prefix: str = "REF", width: int = 8) -> Column:
    """prefix + booking date as yyyyMMdd + id zero-padded to at least ``width`` digits."""
    return F.concat(F.lit(prefix), F.date_format(_col(date_col), "yyyyMMdd"),
                    F.format_string(f"%0{width}d", _col(id_col)))


def name_slug(c: str | Column, length: int = 10) -> Column:
    """Lower-case, drop spaces and full stops, keep the first ``length`` characters."""
    return F.substring(F.translate(F.lower(_col(c)), " .", ""), 1, length)


def expected_balance_after(before: str | Column, amount: str | Column, type_col: str | Column,
                           outflows: list[str] = OUTFLOW_TYPES) -> Column:
    """Closing balance by the rule: before - amount for outflows, before + amount otherwise."""
    b, a = _col(before), _col(amount)
    return F.when(_col(type_col).isin(outflows), b - a).otherwise(b + a)
