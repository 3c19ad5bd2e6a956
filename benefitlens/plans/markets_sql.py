"""Reference SQL (DuckDB) for the repaired history and what is projected from it."""

from benefitlens.functions.states import REGION_NAMES

_CODES = ", ".join(f"('{code}', '{name}')" for code, name in REGION_NAMES.items())

_REPAIRED = f"""
codes(code, name) AS (VALUES {_CODES}),
listed AS (SELECT DISTINCT state, county, lower(strip_accents(trim(county))) AS folded FROM plan_landscape),
named AS (
  SELECT e.* REPLACE (CASE WHEN regexp_full_match(plan_id, '[0-9]{{1,2}}') THEN lpad(plan_id, 3, '0')
                           ELSE plan_id END AS plan_id, coalesce(c.name, e.state) AS state)
  FROM plan_enrollment e LEFT JOIN codes c ON c.code = e.state),
placed AS (
  SELECT n.* REPLACE (CASE
    WHEN EXISTS (SELECT 1 FROM listed l WHERE l.state = n.state AND l.county = n.county) THEN n.county
    WHEN (SELECT count(*) FROM listed l WHERE l.state = n.state
          AND l.folded = lower(strip_accents(trim(n.county)))) = 1
    THEN (SELECT min(l.county) FROM listed l WHERE l.state = n.state
          AND l.folded = lower(strip_accents(trim(n.county))))
    ELSE n.county END AS county) FROM named n),
agreed AS (
  SELECT contract_id, plan_id, file_date,
    CASE WHEN count(DISTINCT plan_type) = 1 THEN min(plan_type) END AS t,
    CASE WHEN count(DISTINCT offers_part_d) = 1 THEN min(offers_part_d) END AS d,
    CASE WHEN count(DISTINCT parent_organization) = 1 THEN min(parent_organization) END AS p,
    CASE WHEN count(DISTINCT organization_marketing_name) = 1 THEN min(organization_marketing_name) END AS m
  FROM placed GROUP BY ALL),
repaired AS (
  SELECT p.* REPLACE (coalesce(plan_type, t) AS plan_type, coalesce(offers_part_d, d) AS offers_part_d,
    coalesce(parent_organization, p) AS parent_organization,
    coalesce(organization_marketing_name, m) AS organization_marketing_name)
  FROM placed p JOIN agreed USING (contract_id, plan_id, file_date)
  QUALIFY row_number() OVER (
    PARTITION BY file_date, contract_id, plan_id, state, county
    ORDER BY loaded_at DESC NULLS LAST, enrollment DESC NULLS LAST,
      coalesce(plan_type, t) DESC NULLS LAST, coalesce(offers_part_d, d) DESC NULLS LAST,
      coalesce(parent_organization, p) DESC NULLS LAST,
      coalesce(organization_marketing_name, m) DESC NULLS LAST) = 1)
"""

ENROLLMENT_REPAIR_SQL = f"WITH {_REPAIRED} SELECT * FROM repaired"

_PROJECTED = _REPAIRED + """,
latest AS (SELECT * FROM repaired WHERE file_date = (SELECT max(file_date) FROM plan_enrollment)),
held AS (
  SELECT state, county, coalesce(plan_type = 'Medicare Prescription Drug Plan', false) AS drug_plan,
    contract_id, plan_id, sum(enrollment)::DOUBLE AS held
  FROM latest WHERE enrollment > 0 GROUP BY ALL),
offers AS (
  SELECT DISTINCT state, county, contract_id, plan_id,
    coalesce(plan_type = 'Medicare Prescription Drug Plan', false) AS drug_plan
  FROM plan_landscape WHERE year(file_date) = 2025),
serving AS (
  SELECT DISTINCT h.state, h.county, o.contract_id, o.plan_id, o.drug_plan
  FROM (SELECT DISTINCT state, county FROM held) h JOIN offers o
  ON o.state = h.state AND (o.county = h.county AND o.county <> 'All Counties' OR o.county = 'All Counties')),
successors AS (
  SELECT DISTINCT PREVIOUS_CONTRACT_ID AS c, PREVIOUS_PLAN_ID AS p, CURRENT_CONTRACT_ID AS nc,
    CURRENT_PLAN_ID AS np FROM plan_crosswalk
  WHERE crosswalk_year = 2024 AND CURRENT_CONTRACT_ID NOT IN ('', 'NA') AND CURRENT_PLAN_ID NOT IN ('', 'NA')),
led AS (
  SELECT h.*, s.nc, s.np, count(*) OVER (PARTITION BY h.state, h.county, h.drug_plan, h.contract_id, h.plan_id) AS n
  FROM held h JOIN successors s ON s.c = h.contract_id AND s.p = h.plan_id
  WHERE EXISTS (SELECT 1 FROM serving v WHERE v.state = h.state AND v.county IS NOT DISTINCT FROM h.county
                AND v.contract_id = s.nc AND v.plan_id = s.np)),
followed AS (
  SELECT state, county, drug_plan, nc AS contract_id, np AS plan_id, sum(held / n) AS followed FROM led GROUP BY ALL),
remaining AS (
  SELECT state, county, drug_plan, sum(held) AS remaining FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM led l WHERE l.state = h.state AND l.county IS NOT DISTINCT FROM h.county
    AND l.drug_plan = h.drug_plan AND l.contract_id = h.contract_id AND l.plan_id = h.plan_id) GROUP BY ALL),
options AS (
  SELECT v.*, coalesce(f.followed, 0) AS w, sum(coalesce(f.followed, 0)) OVER here AS total, count(*) OVER here AS n
  FROM serving v LEFT JOIN followed f ON v.state = f.state AND v.county IS NOT DISTINCT FROM f.county
    AND v.drug_plan = f.drug_plan AND v.contract_id = f.contract_id AND v.plan_id = f.plan_id
  WINDOW here AS (PARTITION BY v.state, v.county, v.drug_plan)),
moved AS (
  SELECT r.state, r.county, r.drug_plan, o.contract_id, o.plan_id,
    CASE WHEN o.n IS NULL THEN remaining WHEN total > 0 THEN remaining * w / total ELSE remaining / n END AS moved
  FROM remaining r LEFT JOIN options o ON r.state = o.state AND r.county IS NOT DISTINCT FROM o.county
    AND r.drug_plan = o.drug_plan),
projected AS (
  SELECT state, county, drug_plan, contract_id, plan_id, sum(followed) AS followed, sum(moved) AS moved,
    sum(followed) + sum(moved) AS members
  FROM (SELECT *, 0::DOUBLE AS moved FROM followed
        UNION ALL BY NAME SELECT *, 0::DOUBLE AS followed FROM moved)
  GROUP BY ALL HAVING sum(followed) + sum(moved) > 0)
"""

NEXT_YEAR_ENROLLMENT_PROJECTION_SQL = f"WITH {_PROJECTED} SELECT * FROM projected"

COUNTY_MARKET_CONCENTRATION_SQL = f"""WITH {_PROJECTED},
organisations AS (SELECT contract_id, min(parent_organization) AS o FROM latest GROUP BY ALL),
members AS (
  SELECT 'now' AS y, state, county, contract_id, enrollment::DOUBLE AS m FROM latest
  WHERE enrollment > 0 AND plan_type IS DISTINCT FROM 'Medicare Prescription Drug Plan'
  UNION ALL SELECT 'next', state, county, contract_id, members FROM projected WHERE NOT drug_plan),
shares AS (
  SELECT y, state, county, coalesce(o, contract_id) AS o, sum(m) AS m FROM members
  LEFT JOIN organisations USING (contract_id)
  WHERE county IS NOT NULL AND contract_id IS NOT NULL GROUP BY ALL),
counties AS (
  SELECT y, state, county, sum(m) AS m, count(*) AS n, round(10000 * sum(m * m) / (sum(m) * sum(m)), 9) AS c
  FROM shares GROUP BY ALL)
SELECT state, county, coalesce(max(m) FILTER (y = 'now'), 0)::BIGINT AS members_now,
  coalesce(max(n) FILTER (y = 'now'), 0) AS organizations_now,
  coalesce(max(n) FILTER (y = 'next'), 0) AS organizations_next,
  max(c) FILTER (y = 'now') AS concentration_now, max(c) FILTER (y = 'next') AS concentration_next,
  max(c) FILTER (y = 'next') - max(c) FILTER (y = 'now') AS change
FROM counties GROUP BY state, county"""
