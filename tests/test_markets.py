"""Repaired history, projection and market concentration against SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from benefitlens.plans import markets as M
from benefitlens.plans import markets_sql as S
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_markets_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    con = duck_for(base)
    repaired, changes = M.repair_run(spark, base)
    assert_same(repaired, con, S.ENROLLMENT_REPAIR_SQL)
    assert changes.where("old_value <=> new_value").isEmpty()
    assert {"plan_id", "state", "county"} <= {r[0] for r in changes.select("column_name").distinct().collect()}
    projected = M.next_year_enrollment_projection(spark, base)
    assert_same(projected, con, S.NEXT_YEAR_ENROLLMENT_PROJECTION_SQL)
    assert_same(M.county_market_concentration(spark, base), con, S.COUNTY_MARKET_CONCENTRATION_SQL)
