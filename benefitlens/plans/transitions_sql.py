"""Reference SQL for the plan-transition jobs, written independently of the
DataFrame code (DuckDB dialect, tables as views under their own names).

Tests run these over the same tables and compare the results with the jobs.
"""

from benefitlens.functions.states import STATE_NAMES

_STATES = ", ".join(f"('{k}', '{v}')" for k, v in STATE_NAMES.items())

# CTE fragments shared by the statements below.
_NULLS = "CASE WHEN {c} IN ('', 'NA', 'N/A', 'NULL') THEN NULL ELSE {c} END"


def _n(c: str) -> str:
    return _NULLS.format(c=c)


_PAIRS_2024 = f"""
pairs AS (
  SELECT {_n('PREVIOUS_CONTRACT_ID')} AS cid_curr, {_n('PREVIOUS_PLAN_ID')} AS pid_curr,
         {_n('CURRENT_CONTRACT_ID')} AS cid_next, {_n('CURRENT_PLAN_ID')} AS pid_next,
         min({_n('STATUS')}) AS cw_status
  FROM plan_crosswalk WHERE crosswalk_year = 2024 GROUP BY ALL
)"""
_SNAP = """
snap AS (SELECT * FROM plan_enrollment
         WHERE file_date = (SELECT max(file_date) FROM plan_enrollment))"""
_STATE_MAP = f"""
states(code, name) AS (VALUES {_STATES})"""
_JOINED = """
joined AS (SELECT s.*, p.cid_next, p.pid_next, p.cw_status FROM snap s
           LEFT JOIN pairs p ON s.contract_id = p.cid_curr AND s.plan_id = p.pid_curr)"""

PLAN_EXIT_IMPACT_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_JOINED}
SELECT plan_type, cw_status, CAST(sum(enrollment) AS BIGINT) AS count FROM joined GROUP BY ALL
"""

SUCCESSOR_PLAN_INFLOW_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_JOINED}
SELECT cid_next, pid_next, count(DISTINCT (contract_id, plan_id)) AS predecessors,
       CAST(sum(enrollment) AS BIGINT) AS members,
       list_sort(list(DISTINCT cw_status) FILTER (WHERE cw_status IS NOT NULL)) AS statuses
FROM joined WHERE cid_next IS NOT NULL AND pid_next IS NOT NULL GROUP BY ALL
"""

LATEST_ENROLLMENT_SNAPSHOT_SQL = f"""WITH {_SNAP} SELECT * FROM snap"""

CROSSWALK_DEDUP_SQL = f"""WITH {_PAIRS_2024} SELECT * FROM pairs"""

CROSSWALK_STATUS_CONFLICTS_SQL = f"""
WITH n AS (
  SELECT crosswalk_year, {_n('PREVIOUS_CONTRACT_ID')} AS cid_curr, {_n('PREVIOUS_PLAN_ID')} AS pid_curr,
         {_n('CURRENT_CONTRACT_ID')} AS cid_next, {_n('CURRENT_PLAN_ID')} AS pid_next,
         {_n('STATUS')} AS status FROM plan_crosswalk)
SELECT crosswalk_year, cid_curr, pid_curr, cid_next, pid_next,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses,
       count(*) AS lines
FROM n GROUP BY ALL HAVING count(DISTINCT status) >= 2
"""

ENROLLMENT_STATE_NAMES_SQL = f"""
WITH {_STATE_MAP}
SELECT e.contract_id, e.plan_id, coalesce(s.name, 'Unknown') AS state, e.county, e.plan_type,
       e.offers_part_d, e.parent_organization, e.organization_marketing_name, e.enrollment,
       e.file_date, e.loaded_at
FROM plan_enrollment e LEFT JOIN states s ON e.state = s.code
"""

PLAN_SUCCESSORS_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_JOINED}
SELECT contract_id, plan_id, state, county, plan_type, enrollment, cid_next, pid_next, cw_status
FROM joined
"""

LANDSCAPE_PLAN_YEAR_SQL = """
SELECT 2024 AS plan_year, * FROM plan_landscape WHERE year(file_date) = 2024
"""

STATEWIDE_DRUG_PLAN_OFFERS_SQL = """
SELECT 2024 AS plan_year, state, contract_id, plan_id, part_d_drug_deductible
FROM plan_landscape WHERE year(file_date) = 2024 AND county = '(All Counties)'
"""

COUNTY_DEDUCTIBLE_BOUNDS_SQL = """
SELECT state, county, min(part_d_drug_deductible) AS dd_min, max(part_d_drug_deductible) AS dd_max,
       count(*) AS offers
FROM plan_landscape WHERE year(file_date) = 2025 GROUP BY ALL
"""

STATE_DEDUCTIBLE_BOUNDS_SQL = """
SELECT state, min(part_d_drug_deductible) AS dd_min, max(part_d_drug_deductible) AS dd_max,
       count(*) AS offers
FROM plan_landscape WHERE year(file_date) = 2025 GROUP BY ALL
"""

DEDUCTIBLE_CHANGE_DETAIL_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_STATE_MAP},
base AS (
  SELECT e.plan_type, e.offers_part_d, e.parent_organization, e.organization_marketing_name,
         coalesce(st.name, 'Unknown') AS state, e.county, e.contract_id AS cid_curr,
         e.plan_id AS pid_curr, e.enrollment, p.cid_next, p.pid_next, p.cw_status
  FROM snap e LEFT JOIN states st ON e.state = st.code
  LEFT JOIN pairs p ON e.contract_id = p.cid_curr AND e.plan_id = p.pid_curr),
cur AS (SELECT * FROM plan_landscape WHERE year(file_date) = 2024),
nxt AS (SELECT * FROM plan_landscape WHERE year(file_date) = 2025),
cb AS (SELECT state, county, min(part_d_drug_deductible) AS lo, max(part_d_drug_deductible) AS hi
       FROM nxt GROUP BY ALL),
sb AS (SELECT state, min(part_d_drug_deductible) AS lo, max(part_d_drug_deductible) AS hi
       FROM nxt GROUP BY ALL),
j AS (
  SELECT b.*, coalesce(c1.part_d_drug_deductible, s1.part_d_drug_deductible) AS dd_curr,
         coalesce(c2.part_d_drug_deductible, s2.part_d_drug_deductible) AS dd_next,
         coalesce(cb.lo, sb.lo) AS b_lo, coalesce(cb.hi, sb.hi) AS b_hi
  FROM base b
  LEFT JOIN cur c1 ON c1.state = b.state AND c1.county = b.county
       AND c1.contract_id = b.cid_curr AND c1.plan_id = b.pid_curr
  LEFT JOIN (SELECT * FROM cur WHERE county = '(All Counties)') s1 ON s1.state = b.state
       AND s1.contract_id = b.cid_curr AND s1.plan_id = b.pid_curr
  LEFT JOIN nxt c2 ON c2.state = b.state AND c2.county = b.county
       AND c2.contract_id = b.cid_next AND c2.plan_id = b.pid_next
  LEFT JOIN (SELECT * FROM nxt WHERE county = 'All Counties') s2 ON s2.state = b.state
       AND s2.contract_id = b.cid_next AND s2.plan_id = b.pid_next
  LEFT JOIN cb ON cb.state = b.state AND cb.county = b.county
  LEFT JOIN sb ON sb.state = b.state),
k AS (
  SELECT *,
    CASE WHEN cw_status IS NOT NULL AND cw_status <> 'Terminated/Non-renewed Contract'
         THEN dd_next ELSE b_hi END AS dd_next_max,
    CASE WHEN cw_status IS NOT NULL AND cw_status <> 'Terminated/Non-renewed Contract'
         THEN dd_next ELSE b_lo END AS dd_next_min
  FROM j)
SELECT plan_type, offers_part_d, parent_organization, organization_marketing_name, state, county,
       cid_curr, pid_curr, enrollment, dd_curr, dd_next_max, dd_next_min,
       dd_next_max - dd_curr AS dd_diff_max, dd_next_min - dd_curr AS dd_diff_min,
       (dd_next_max - dd_curr) * enrollment AS wt_dd_diff_max,
       (dd_next_min - dd_curr) * enrollment AS wt_dd_diff_min, cw_status
FROM k
"""


def _summary(where: str = "TRUE", keys: str = "") -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""
WITH d AS ({DEDUCTIBLE_CHANGE_DETAIL_SQL}),
s AS (SELECT {sel}sum(wt_dd_diff_max) AS sum_wt_dd_diff_max, sum(wt_dd_diff_min) AS sum_wt_dd_diff_min,
             CAST(sum(enrollment) AS BIGINT) AS members,
             CAST(sum(CASE WHEN wt_dd_diff_min IS NOT NULL THEN enrollment END) AS BIGINT) AS matched_members
      FROM d WHERE {where} {grp})
SELECT {sel}sum_wt_dd_diff_max / nullif(members, 0) AS avg_dd_diff_max,
       sum_wt_dd_diff_min / nullif(members, 0) AS avg_dd_diff_min,
       sum_wt_dd_diff_max, sum_wt_dd_diff_min, members, matched_members FROM s
"""


DEDUCTIBLE_CHANGE_OVERALL_SQL = _summary()
DEDUCTIBLE_CHANGE_EXCLUDING_PDP_SQL = _summary(
    "plan_type IS NOT NULL AND plan_type <> 'Medicare Prescription Drug Plan'")
DEDUCTIBLE_CHANGE_ZERO_DEDUCTIBLE_SQL = _summary("dd_curr = 0")
DEDUCTIBLE_CHANGE_BY_STATE_SQL = _summary(keys="state")
DEDUCTIBLE_CHANGE_BY_ORGANIZATION_SQL = _summary(keys="parent_organization")
DEDUCTIBLE_CHANGE_BY_PLAN_TYPE_SQL = _summary(keys="plan_type")
DEDUCTIBLE_CHANGE_REPORT_SQL = (
    f"SELECT 'all' AS cohort, * FROM ({DEDUCTIBLE_CHANGE_OVERALL_SQL}) UNION ALL "
    f"SELECT 'excluding_pdp', * FROM ({DEDUCTIBLE_CHANGE_EXCLUDING_PDP_SQL}) UNION ALL "
    f"SELECT 'zero_deductible', * FROM ({DEDUCTIBLE_CHANGE_ZERO_DEDUCTIBLE_SQL})")

CONTINUING_PLANS_WITHOUT_OFFER_SQL = f"""
WITH d AS ({DEDUCTIBLE_CHANGE_DETAIL_SQL})
SELECT cid_curr, pid_curr, cw_status, state, county, count(*) AS row_count,
       CAST(sum(enrollment) AS BIGINT) AS members
FROM d WHERE cw_status IS NOT NULL AND cw_status <> 'Terminated/Non-renewed Contract'
  AND dd_next_min IS NULL GROUP BY ALL
"""

ZERO_DEDUCTIBLE_LOSS_TOP_ORGANIZATIONS_SQL = f"""
WITH d AS ({DEDUCTIBLE_CHANGE_DETAIL_SQL}),
o AS (SELECT parent_organization, CAST(sum(enrollment) AS BIGINT) AS members FROM d
      WHERE dd_curr = 0 AND dd_next_min > 0 AND parent_organization IS NOT NULL GROUP BY ALL
      HAVING sum(enrollment) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY members DESC, parent_organization) AS INT) AS rank,
       parent_organization, members FROM o ORDER BY rank LIMIT 10
"""

DEDUCTIBLE_CHANGE_HISTOGRAM_SQL = f"""
WITH d AS ({DEDUCTIBLE_CHANGE_DETAIL_SQL}),
b AS (SELECT 'min' AS bound, floor(dd_diff_min / 50.0) * 50.0 AS bucket_low, enrollment FROM d
      UNION ALL
      SELECT 'max', floor(dd_diff_max / 50.0) * 50.0, enrollment FROM d)
SELECT bound, CAST(bucket_low AS DOUBLE) AS bucket_low, count(*) AS row_count,
       CAST(sum(enrollment) AS BIGINT) AS members FROM b GROUP BY ALL
"""

ZERO_DEDUCTIBLE_LOSS_OVERALL_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUCTIBLE_CHANGE_DETAIL_SQL}) WHERE dd_curr = 0)
SELECT CAST(coalesce(sum(enrollment), 0) AS BIGINT) AS members,
       CAST(coalesce(sum(enrollment) FILTER (WHERE dd_next_min > 0), 0) AS BIGINT) AS certain_members,
       CAST(coalesce(sum(enrollment) FILTER (WHERE dd_next_max > 0), 0) AS BIGINT) AS possible_members,
       CAST(coalesce(sum(enrollment) FILTER (WHERE dd_next_max IS NULL), 0) AS BIGINT) AS unknown_members
FROM d
"""

PREMIUM_CHANGE_BOUNDS_SQL = (
    DEDUCTIBLE_CHANGE_REPORT_SQL.replace("part_d_drug_deductible", "monthly_premium")
    .replace("_dd_diff", "_diff").replace("zero_deductible", "zero_premium"))

_STRANDED = f"""
cw AS (SELECT {_n('PREVIOUS_CONTRACT_ID')} AS pc, {_n('PREVIOUS_PLAN_ID')} AS pp,
              {_n('CURRENT_CONTRACT_ID')} AS cc, {_n('CURRENT_PLAN_ID')} AS cp
       FROM plan_crosswalk WHERE crosswalk_year = 2024),
stranded AS (
  SELECT s.*, EXISTS (SELECT 1 FROM cw WHERE pc = s.contract_id AND pp = s.plan_id) AS in_crosswalk
  FROM snap s
  WHERE NOT EXISTS (SELECT 1 FROM cw WHERE pc = s.contract_id AND pp = s.plan_id
                    AND cc IS NOT NULL AND cp IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM plan_landscape l WHERE year(l.file_date) = 2025
                    AND l.contract_id = s.contract_id AND l.plan_id = s.plan_id))"""

MEMBERS_WHO_MUST_CHOOSE_SQL = f"""
WITH {_SNAP}, {_STRANDED}
SELECT plan_type, in_crosswalk, CAST(sum(enrollment) AS BIGINT) AS members,
       count(DISTINCT (contract_id, plan_id)) AS plans FROM stranded GROUP BY ALL
"""

REPLACEMENT_PLAN_OPTIONS_SQL = f"""
WITH {_SNAP}, {_STRANDED}, 
states(code, name) AS (VALUES {_STATES}, ('PR', 'Puerto Rico'), ('GU', 'Guam'), ('VI', 'Virgin Islands')),
g AS (SELECT contract_id, plan_id, plan_type, state, county, CAST(sum(enrollment) AS BIGINT) AS members
      FROM stranded GROUP BY ALL),
m AS (SELECT g.*, name, plan_type IS NOT NULL AND name IS NOT NULL
             AND (plan_type = 'Medicare Prescription Drug Plan' OR county IS NOT NULL) AS known
      FROM g LEFT JOIN states ON g.state = code)
SELECT m.contract_id, m.plan_id, m.plan_type, m.state, m.county, m.members,
       CASE WHEN known THEN count(DISTINCT (o.contract_id, o.plan_id))
         FILTER (WHERE o.contract_id IS NOT NULL) END AS options,
       CASE WHEN known THEN count(DISTINCT (o.contract_id, o.plan_id))
         FILTER (WHERE o.part_d_drug_deductible = 0) END AS zero_deductible_options,
       min(o.part_d_drug_deductible) AS dd_min, max(o.part_d_drug_deductible) AS dd_max,
       min(o.monthly_premium) AS premium_min
FROM m LEFT JOIN (SELECT * FROM plan_landscape WHERE year(file_date) = 2025) o ON o.state = m.name
  AND CASE WHEN m.plan_type = 'Medicare Prescription Drug Plan'
           THEN o.plan_type = m.plan_type AND o.county = 'All Counties'
           ELSE m.plan_type IS NOT NULL AND o.plan_type <> 'Medicare Prescription Drug Plan'
                AND strip_accents(o.county) = strip_accents(m.county) END
GROUP BY m.contract_id, m.plan_id, m.plan_type, m.state, m.county, m.members, known
"""

TERMINATED_MEMBERS_BY_PLAN_TYPE_AND_STATE_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_JOINED},
t AS (SELECT *, coalesce(cw_status = 'Terminated/Non-renewed Contract', false) AS ends FROM joined),
a AS (SELECT state, plan_type, CAST(sum(enrollment) AS BIGINT) AS all_members,
             CASE WHEN bool_or(ends) THEN CAST(sum(enrollment) FILTER (WHERE ends) AS BIGINT)
                  ELSE 0 END AS terminated_members,
             count(DISTINCT (contract_id, plan_id)) FILTER (WHERE ends) AS terminated_plans
      FROM t GROUP BY ALL)
SELECT *, terminated_members / nullif(all_members, 0) AS share FROM a
"""

UNMATCHED_ENROLLMENT_OFFERS_SQL = f"""
WITH {_SNAP}, {_STATE_MAP},
s AS (SELECT e.contract_id, e.plan_id, coalesce(st.name, 'Unknown') AS state, e.county, e.enrollment
      FROM snap e LEFT JOIN states st ON e.state = st.code),
cur AS (SELECT * FROM plan_landscape WHERE year(file_date) = 2024)
SELECT contract_id, plan_id, state, county, count(*) AS row_count,
       CAST(sum(enrollment) AS BIGINT) AS members
FROM s WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.state = s.state AND cur.county = s.county
                         AND cur.contract_id = s.contract_id AND cur.plan_id = s.plan_id)
       AND NOT EXISTS (SELECT 1 FROM cur WHERE cur.state = s.state AND cur.county = '(All Counties)'
                         AND cur.contract_id = s.contract_id AND cur.plan_id = s.plan_id)
GROUP BY ALL
"""

LANDSCAPE_REPEATED_KEYS_SQL = """
SELECT CAST(year(file_date) AS INT) AS plan_year, state, county, contract_id, plan_id,
       count(*) AS row_count, count(DISTINCT segment_id) AS segments,
       count(DISTINCT part_d_drug_deductible) AS deductibles
FROM plan_landscape GROUP BY ALL HAVING count(*) >= 2
"""

ENROLLMENT_VALIDATION_SQL = """
SELECT contract_id, plan_id, state, county, file_date, reason FROM (
  SELECT *, CASE
    WHEN contract_id IS NULL OR NOT regexp_full_match(contract_id, '[A-Z][0-9]{4}') THEN 'bad_contract_id'
    WHEN plan_id IS NULL OR NOT regexp_full_match(plan_id, '[0-9]{3}') THEN 'bad_plan_id'
    WHEN county IS NULL THEN 'null_county'
    WHEN enrollment < 0 THEN 'negative_enrollment' END AS reason
  FROM plan_enrollment) WHERE reason IS NOT NULL
"""

PLANS_IN_BOTH_YEARS_SQL = """
WITH c AS (SELECT contract_id, plan_id, count(DISTINCT (state, county)) AS regions,
                  min(part_d_drug_deductible) AS lo, max(part_d_drug_deductible) AS hi
           FROM plan_landscape WHERE year(file_date) = 2024 GROUP BY ALL),
     n AS (SELECT contract_id, plan_id, count(DISTINCT (state, county)) AS regions,
                  min(part_d_drug_deductible) AS lo, max(part_d_drug_deductible) AS hi
           FROM plan_landscape WHERE year(file_date) = 2025 GROUP BY ALL)
SELECT c.contract_id, c.plan_id, c.regions AS regions_curr, n.regions AS regions_next,
       c.lo AS dd_min_curr, c.hi AS dd_max_curr, n.lo AS dd_min_next, n.hi AS dd_max_next
FROM c JOIN n ON c.contract_id = n.contract_id AND c.plan_id = n.plan_id
"""

_LATEST_VERSIONS = """
kept AS (SELECT * FROM plan_enrollment QUALIFY row_number() OVER (
           PARTITION BY file_date, contract_id, plan_id, state, county
           ORDER BY loaded_at DESC NULLS LAST, enrollment DESC NULLS LAST, plan_type DESC NULLS LAST,
                    offers_part_d DESC NULLS LAST, parent_organization DESC NULLS LAST,
                    organization_marketing_name DESC NULLS LAST) = 1)"""

ENROLLMENT_MONTHLY_TREND_SQL = f"""
WITH {_LATEST_VERSIONS}
SELECT file_date, plan_type, CAST(sum(enrollment) AS BIGINT) AS members, count(*) AS locations,
       count(*) FILTER (WHERE enrollment IS NULL) AS suppressed FROM kept GROUP BY ALL
"""

ENROLLMENT_MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH {_LATEST_VERSIONS},
p AS (SELECT contract_id, plan_id, file_date, CAST(sum(enrollment) AS BIGINT) AS members
      FROM kept GROUP BY ALL),
m AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date
      FROM (SELECT DISTINCT file_date FROM plan_enrollment))
SELECT p.contract_id, p.plan_id, p.file_date, p.members, q.members AS prev_members,
       p.members - q.members AS change
FROM p JOIN m ON p.file_date = m.file_date
LEFT JOIN p q ON q.contract_id = p.contract_id AND q.plan_id = p.plan_id AND q.file_date = m.prev_date
"""

ENROLLMENT_SNAPSHOT_UPSERT_SQL = f"WITH {_LATEST_VERSIONS} SELECT * FROM kept"

PLAN_EXIT_IMPACT_HISTORY_SQL = f"""
WITH pairs AS (
  SELECT crosswalk_year, {_n('PREVIOUS_CONTRACT_ID')} AS cid_curr, {_n('PREVIOUS_PLAN_ID')} AS pid_curr,
         {_n('CURRENT_CONTRACT_ID')} AS cid_next, {_n('CURRENT_PLAN_ID')} AS pid_next,
         min({_n('STATUS')}) AS cw_status
  FROM plan_crosswalk GROUP BY ALL),
last AS (SELECT year(file_date) AS y, max(file_date) AS d FROM plan_enrollment GROUP BY ALL),
snap AS (SELECT y.crosswalk_year, e.* FROM (SELECT DISTINCT crosswalk_year FROM plan_crosswalk) y
         JOIN last ON last.y = y.crosswalk_year JOIN plan_enrollment e ON e.file_date = last.d)
SELECT s.crosswalk_year, s.plan_type, p.cw_status, CAST(sum(s.enrollment) AS BIGINT) AS count
FROM snap s LEFT JOIN pairs p ON p.crosswalk_year = s.crosswalk_year
  AND s.contract_id = p.cid_curr AND s.plan_id = p.pid_curr
GROUP BY ALL
"""

TERMINATED_MEMBERS_BY_COUNTY_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_JOINED}
SELECT state, county, CAST(sum(enrollment) AS BIGINT) AS members,
       count(DISTINCT (contract_id, plan_id)) AS plans
FROM joined WHERE cw_status = 'Terminated/Non-renewed Contract' GROUP BY ALL
"""

TERMINATED_MEMBERS_BY_ORGANIZATION_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_JOINED},
a AS (SELECT parent_organization, CAST(sum(enrollment) AS BIGINT) AS all_members,
             CAST(coalesce(sum(enrollment) FILTER (WHERE cw_status = 'Terminated/Non-renewed Contract'), 0) AS BIGINT)
               AS terminated_members
      FROM joined GROUP BY ALL)
SELECT *, terminated_members / nullif(all_members, 0) AS share FROM a
"""

ORGANIZATION_MARKET_SHARE_SQL = f"""
WITH {_SNAP},
o AS (SELECT state, parent_organization, CAST(sum(enrollment) AS BIGINT) AS members FROM snap GROUP BY ALL),
s AS (SELECT state, CAST(sum(enrollment) AS BIGINT) AS state_members FROM snap GROUP BY ALL)
SELECT o.state, o.parent_organization, o.members, s.state_members,
       o.members / nullif(s.state_members, 0) AS share
FROM o JOIN s ON o.state = s.state
"""

SERVICE_AREA_REDUCTIONS_SQL = f"""
WITH {_PAIRS_2024}, {_SNAP}, {_STATE_MAP},
cur AS (SELECT DISTINCT state, county, contract_id, plan_id FROM plan_landscape
        WHERE year(file_date) = 2024 AND county NOT IN ('(All Counties)', 'All Counties')),
nxt AS (SELECT DISTINCT state, county, contract_id, plan_id FROM plan_landscape
        WHERE year(file_date) = 2025),
r AS (SELECT p.cid_curr, p.pid_curr, p.cid_next, p.pid_next, c.state, c.county, p.cw_status
      FROM pairs p JOIN cur c ON c.contract_id = p.cid_curr AND c.plan_id = p.pid_curr
      WHERE p.cid_next IS NOT NULL AND p.pid_next IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM nxt n WHERE n.contract_id = p.cid_next AND n.plan_id = p.pid_next
                        AND n.state = c.state AND n.county = c.county)),
m AS (SELECT e.contract_id, e.plan_id, coalesce(st.name, 'Unknown') AS state, e.county,
             CAST(sum(e.enrollment) AS BIGINT) AS members
      FROM snap e LEFT JOIN states st ON e.state = st.code GROUP BY ALL)
SELECT r.*, m.members FROM r LEFT JOIN m ON m.contract_id = r.cid_curr AND m.plan_id = r.pid_curr
  AND m.state = r.state AND m.county = r.county
"""

NEW_COUNTY_OFFERS_SQL = f"""
WITH cw AS (SELECT {_n('PREVIOUS_CONTRACT_ID')} AS pc, {_n('PREVIOUS_PLAN_ID')} AS pp,
                   {_n('CURRENT_CONTRACT_ID')} AS cc, {_n('CURRENT_PLAN_ID')} AS cp
            FROM plan_crosswalk WHERE crosswalk_year = 2024),
cur AS (SELECT * FROM plan_landscape WHERE year(file_date) = 2024
        AND county NOT IN ('(All Counties)', 'All Counties')),
nxt AS (SELECT * FROM plan_landscape WHERE year(file_date) = 2025
        AND county NOT IN ('(All Counties)', 'All Counties'))
SELECT state, county, contract_id, plan_id, count(*) AS offers FROM nxt n
WHERE NOT EXISTS (SELECT 1 FROM cw JOIN cur c ON c.contract_id = cw.pc AND c.plan_id = cw.pp
                  WHERE cw.cc = n.contract_id AND cw.cp = n.plan_id
                    AND c.state = n.state AND c.county = n.county)
GROUP BY ALL
"""

PLAN_CHOICE_BY_COUNTY_SQL = """
WITH co AS (SELECT * FROM plan_landscape WHERE county NOT IN ('(All Counties)', 'All Counties')
            AND year(file_date) IN (2024, 2025)),
c AS (SELECT state, county,
             count(DISTINCT (contract_id, plan_id)) FILTER (WHERE year(file_date) = 2024) AS plans_curr,
             count(DISTINCT (contract_id, plan_id)) FILTER (WHERE year(file_date) = 2025) AS plans_next
      FROM co GROUP BY ALL),
s AS (SELECT state,
             count(DISTINCT (contract_id, plan_id)) FILTER (WHERE year(file_date) = 2024
                                                            AND county = '(All Counties)') AS sc,
             count(DISTINCT (contract_id, plan_id)) FILTER (WHERE year(file_date) = 2025
                                                            AND county = 'All Counties') AS sn
      FROM plan_landscape GROUP BY ALL)
SELECT c.state, c.county, c.plans_curr, c.plans_next, coalesce(s.sc, 0) AS statewide_curr,
       coalesce(s.sn, 0) AS statewide_next,
       c.plans_next + coalesce(s.sn, 0) - c.plans_curr - coalesce(s.sc, 0) AS change
FROM c LEFT JOIN s ON s.state = c.state
"""

COUNTIES_PER_CONTRACT_SQL = """
SELECT contract_id, count(*) AS row_count,
       count(DISTINCT (state, county)) FILTER (WHERE county IS NOT NULL) AS counties
FROM plan_enrollment GROUP BY ALL
"""

DEDUCTIBLE_CHANGE_QUANTILES_SQL = f"""
WITH d AS (SELECT * FROM ({DEDUCTIBLE_CHANGE_DETAIL_SQL}) WHERE enrollment > 0),
v AS (SELECT 'min' AS bound, dd_diff_min AS value, enrollment FROM d
      UNION ALL SELECT 'max', dd_diff_max, enrollment FROM d),
c AS (SELECT a.bound, a.value, CAST(sum(b.enrollment) AS DOUBLE) AS reached
      FROM (SELECT DISTINCT bound, value FROM v) a
      JOIN v b ON a.bound = b.bound AND b.value <= a.value GROUP BY ALL)
SELECT g.bound, CAST(p AS DOUBLE) AS p,
       (SELECT min(value) FROM c WHERE c.bound = g.bound AND reached >= CAST(p AS DOUBLE) * g.total) AS value
FROM (SELECT bound, max(reached) AS total FROM c GROUP BY ALL) g, (VALUES (0.1), (0.25), (0.5), (0.75), (0.9)) levels(p)
"""
