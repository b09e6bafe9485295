"""Every query with reference SQL returns exactly the rows DuckDB computes from the same raw files."""

from __future__ import annotations

import pytest

from tellerlake import queries
from tellerlake.plans.oracles import APART_FROM_NOISE, ORACLES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, ORACLES[name], sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row sample")
    assert_same_rows(getattr(queries, name)(spark, odd), ORACLES[name], odd)


@pytest.mark.parametrize("name", sorted(APART_FROM_NOISE))
def test_values_apart_from_load_time(spark, sf001, name):
    assert_same_rows(getattr(queries, name)(spark, sf001).drop("etl_loaded_at"), APART_FROM_NOISE[name], sf001)
