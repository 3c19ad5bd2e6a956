"""Plan-transition jobs against independently written SQL over the same tables."""

from __future__ import annotations

import pytest

from benefitlens.plans import plan_loss as L
from benefitlens.plans import transitions as T
from benefitlens.plans import transitions_sql as S
from tests.compare import assert_same

CASES = [
    (T.plan_exit_impact, S.PLAN_EXIT_IMPACT_SQL),
    (T.latest_enrollment_snapshot, S.LATEST_ENROLLMENT_SNAPSHOT_SQL),
    (T.crosswalk_dedup, S.CROSSWALK_DEDUP_SQL),
    (T.crosswalk_status_conflicts, S.CROSSWALK_STATUS_CONFLICTS_SQL),
    (T.enrollment_state_names, S.ENROLLMENT_STATE_NAMES_SQL),
    (T.plan_successors, S.PLAN_SUCCESSORS_SQL),
    (T.landscape_plan_year, S.LANDSCAPE_PLAN_YEAR_SQL),
    (T.statewide_drug_plan_offers, S.STATEWIDE_DRUG_PLAN_OFFERS_SQL),
    (T.county_deductible_bounds, S.COUNTY_DEDUCTIBLE_BOUNDS_SQL),
    (T.state_deductible_bounds, S.STATE_DEDUCTIBLE_BOUNDS_SQL),
    (T.deductible_change_detail_job, S.DEDUCTIBLE_CHANGE_DETAIL_SQL),
    (T.deductible_change_overall, S.DEDUCTIBLE_CHANGE_OVERALL_SQL),
    (T.deductible_change_excluding_pdp, S.DEDUCTIBLE_CHANGE_EXCLUDING_PDP_SQL),
    (T.deductible_change_zero_deductible, S.DEDUCTIBLE_CHANGE_ZERO_DEDUCTIBLE_SQL),
    (T.deductible_change_report, S.DEDUCTIBLE_CHANGE_REPORT_SQL),
    (T.deductible_change_by_state, S.DEDUCTIBLE_CHANGE_BY_STATE_SQL),
    (T.deductible_change_by_organization, S.DEDUCTIBLE_CHANGE_BY_ORGANIZATION_SQL),
    (T.deductible_change_by_plan_type, S.DEDUCTIBLE_CHANGE_BY_PLAN_TYPE_SQL),
    (T.continuing_plans_without_offer, S.CONTINUING_PLANS_WITHOUT_OFFER_SQL),
    (T.zero_deductible_loss_top_organizations, S.ZERO_DEDUCTIBLE_LOSS_TOP_ORGANIZATIONS_SQL),
    (T.deductible_change_histogram, S.DEDUCTIBLE_CHANGE_HISTOGRAM_SQL),
    (T.unmatched_enrollment_offers, S.UNMATCHED_ENROLLMENT_OFFERS_SQL),
    (T.landscape_repeated_keys, S.LANDSCAPE_REPEATED_KEYS_SQL),
    (T.enrollment_validation, S.ENROLLMENT_VALIDATION_SQL),
    (T.plans_in_both_years_job, S.PLANS_IN_BOTH_YEARS_SQL),
    (T.enrollment_monthly_trend, S.ENROLLMENT_MONTHLY_TREND_SQL),
    (T.enrollment_month_over_month_change, S.ENROLLMENT_MONTH_OVER_MONTH_CHANGE_SQL),
    (T.enrollment_latest_versions, S.ENROLLMENT_SNAPSHOT_UPSERT_SQL),
    (T.plan_exit_impact_history, S.PLAN_EXIT_IMPACT_HISTORY_SQL),
    (T.successor_plan_inflow, S.SUCCESSOR_PLAN_INFLOW_SQL),
    (T.terminated_members_by_county, S.TERMINATED_MEMBERS_BY_COUNTY_SQL),
    (T.terminated_members_by_organization, S.TERMINATED_MEMBERS_BY_ORGANIZATION_SQL),
    (T.organization_market_share, S.ORGANIZATION_MARKET_SHARE_SQL),
    (T.service_area_reductions, S.SERVICE_AREA_REDUCTIONS_SQL),
    (T.new_county_offers, S.NEW_COUNTY_OFFERS_SQL),
    (T.plan_choice_by_county_job, S.PLAN_CHOICE_BY_COUNTY_SQL),
    (T.counties_per_contract_approx, S.COUNTIES_PER_CONTRACT_SQL),
    (T.deductible_change_quantiles_approx, S.DEDUCTIBLE_CHANGE_QUANTILES_SQL),
    (T.zero_deductible_loss_overall, S.ZERO_DEDUCTIBLE_LOSS_OVERALL_SQL),
    (T.premium_change_bounds, S.PREMIUM_CHANGE_BOUNDS_SQL),
    (L.members_who_must_choose, S.MEMBERS_WHO_MUST_CHOOSE_SQL),
    (L.replacement_plan_options, S.REPLACEMENT_PLAN_OPTIONS_SQL),
    (L.terminated_members_by_plan_type_and_state, S.TERMINATED_MEMBERS_BY_PLAN_TYPE_AND_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_dirty_tables(spark, folder, job_sql=CASES):
    from tests.conftest import data_root, duck_for
    import os

    base = os.path.join(data_root(), folder)
    con = duck_for(base)
    for job, sql in job_sql:
        assert_same(job(spark, base), con, sql)
