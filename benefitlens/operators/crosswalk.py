"""Plan crosswalk: NULL tokens, per-year deduplication, successor joins, lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.functions.nulls import DEFAULT_NULL_TOKENS, null_if_token
from benefitlens.session import cut_lineage

ID_COLUMNS = ("PREVIOUS_CONTRACT_ID", "PREVIOUS_PLAN_ID", "CURRENT_CONTRACT_ID", "CURRENT_PLAN_ID")
STRING_COLUMNS = ("PREVIOUS_CONTRACT_ID", "PREVIOUS_PLAN_ID", "PREVIOUS_PLAN_NAME",
                  "CURRENT_CONTRACT_ID", "CURRENT_PLAN_ID", "CURRENT_PLAN_NAME", "STATUS")
TERMINATED = "Terminated/Non-renewed Contract"

# Names of the deduplicated crosswalk: current-year plan -> next-year plan.
PAIR_COLUMNS = ("cid_curr", "pid_curr", "cid_next", "pid_next")


def normalize_crosswalk(df: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Placeholder tokens in the string columns become NULL; nothing is trimmed."""
    return df.withColumns({c: null_if_token(c, tokens) for c in STRING_COLUMNS if c in df.columns})


def pair_columns(df: DataFrame) -> DataFrame:
    """Rename the four id columns to the current/next pair names."""
    return df.withColumnsRenamed(dict(zip(ID_COLUMNS, PAIR_COLUMNS)))


def dedup_crosswalk(df: DataFrame) -> DataFrame:
    """One row per (previous plan, successor plan), NULLs equal, least STATUS.

    ``min`` is a partial aggregate, so repeated lines collapse before the
    shuffle; the result is deterministic whatever the input order.
    """
    return (pair_columns(df).groupBy(*PAIR_COLUMNS)
            .agg(F.min("STATUS").alias("cw_status")))


def crosswalk_pairs(crosswalk: DataFrame, year: int,
                    tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Normalised, deduplicated pairs of one crosswalk year."""
    rows = crosswalk.where(F.col("crosswalk_year") == year)
    return dedup_crosswalk(normalize_crosswalk(rows.select(*ID_COLUMNS, "STATUS"), tokens))


def attach_successors(facts: DataFrame, pairs: DataFrame,
                      contract_col: str = "contract_id", plan_col: str = "plan_id") -> DataFrame:
    """Left join facts to every successor of their plan (fan-out kept).

    Unmatched facts stay once with NULL successor and status. The crosswalk is
    a per-year file of plans, small at any enrollment volume; AQE broadcasts it
    once its runtime size is below the broadcast threshold and otherwise
    keeps a skew-split sort-merge join.
    """
    cond = (F.col(contract_col) == F.col("cid_curr")) & (F.col(plan_col) == F.col("pid_curr"))
    joined = facts.join(pairs, cond, "left")
    return joined.drop("cid_curr", "pid_curr")


def status_conflicts(crosswalk: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Plan pairs listed with two or more distinct statuses in one crosswalk year."""
    norm = pair_columns(normalize_crosswalk(crosswalk, tokens))
    keys = ["crosswalk_year", *PAIR_COLUMNS]
    return (norm.groupBy(*keys)
            .agg(F.array_sort(F.collect_set("STATUS")).alias("statuses"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.size("statuses") >= 2))


def lineage_closure(crosswalk: DataFrame, tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
                    checkpoint_every: int = 4) -> DataFrame:
    """Where the members of each earliest-year plan end up after every crosswalk year.

    A frontier of (origin, plan, year, paths) steps through one crosswalk year
    per iteration; it is re-aggregated each step so fan-outs multiply path
    counts instead of rows. The loop runs once per distinct crosswalk year (a
    handful of values, collected as metadata). Every ``checkpoint_every``
    steps the frontier is checkpointed to cut lineage.
    """
    norm = normalize_crosswalk(crosswalk.select("crosswalk_year", *ID_COLUMNS, "STATUS"), tokens)
    pairs = (pair_columns(norm).groupBy("crosswalk_year", *PAIR_COLUMNS)
             .agg(F.min("STATUS").alias("cw_status")))
    years = sorted(r[0] for r in pairs.select("crosswalk_year").distinct().collect()
                   if r[0] is not None)
    out_schema = ("origin_contract_id string, origin_plan_id string, final_contract_id string, "
                  "final_plan_id string, final_year int, paths bigint")
    spark = crosswalk.sparkSession
    if not years:
        return spark.createDataFrame([], out_schema)
    y0 = years[0]
    frontier = (pairs.where((F.col("crosswalk_year") == y0) & F.col("cid_curr").isNotNull()
                            & F.col("pid_curr").isNotNull())
                .select(F.col("cid_curr").alias("origin_contract_id"),
                        F.col("pid_curr").alias("origin_plan_id"),
                        F.col("cid_curr").alias("cur_contract"),
                        F.col("pid_curr").alias("cur_plan"))
                .distinct()
                .withColumn("cur_year", F.lit(y0)).withColumn("paths", F.lit(1).cast("bigint")))
    finished = []
    year_set = set(years)
    year = y0
    step = 0
    while True:
        step_pairs = pairs.where(F.col("crosswalk_year") == year)
        if year not in year_set:
            finished.append(frontier.select(
                "origin_contract_id", "origin_plan_id",
                F.col("cur_contract").alias("final_contract_id"),
                F.col("cur_plan").alias("final_plan_id"),
                F.col("cur_year").alias("final_year"), "paths"))
            break
        cond = ((frontier.cur_contract == step_pairs.cid_curr)
                & (frontier.cur_plan == step_pairs.pid_curr))
        joined = frontier.join(step_pairs, cond, "left")
        # No crosswalk row: the path ends at the current plan.
        finished.append(joined.where(F.col("cid_curr").isNull()).select(
            "origin_contract_id", "origin_plan_id",
            F.col("cur_contract").alias("final_contract_id"),
            F.col("cur_plan").alias("final_plan_id"),
            F.col("cur_year").alias("final_year"), "paths"))
        matched = joined.where(F.col("cid_curr").isNotNull())
        null_next = F.col("cid_next").isNull() | F.col("pid_next").isNull()
        # A NULL successor ends the path in the year it would have entered.
        finished.append(matched.where(null_next).select(
            "origin_contract_id", "origin_plan_id",
            F.lit(None).cast("string").alias("final_contract_id"),
            F.lit(None).cast("string").alias("final_plan_id"),
            (F.col("cur_year") + 1).cast("int").alias("final_year"), "paths"))
        frontier = (matched.where(~null_next)
                    .groupBy("origin_contract_id", "origin_plan_id",
                             F.col("cid_next").alias("cur_contract"),
                             F.col("pid_next").alias("cur_plan"))
                    .agg(F.sum("paths").alias("paths"))
                    .withColumn("cur_year", F.lit(year + 1)))
        year += 1
        step += 1
        if checkpoint_every and step % checkpoint_every == 0:
            frontier = cut_lineage(frontier)
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return (result.groupBy("origin_contract_id", "origin_plan_id", "final_contract_id",
                           "final_plan_id", F.col("final_year").cast("int").alias("final_year"))
            .agg(F.sum("paths").cast("bigint").alias("paths")))
