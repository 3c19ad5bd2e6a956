"""How often the deductible detail shuffles the enrollment snapshot, and its size check."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from benefitlens.operators.deductibles import broadcast_small
from benefitlens.plans import transitions


def shuffles_above_scan(df, table: str) -> int:
    """Exchanges that the rows of ``table`` pass in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, most = [], None
    for line in plan.splitlines():
        depth = re.search(r"[A-Za-z*(]", line).start()
        above = [(d, text) for d, text in above if d < depth]
        if "FileScan" in line and f"{table}.parquet" in line and "enrollment#" in line:
            most = max(most or 0, sum("Exchange hashpartitioning" in text for _, text in above))
        above.append((depth, line))
    assert most is not None
    return most


def test_detail_shuffles_the_snapshot_once_at_most(spark, small_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.maxMetadataStringLength": "1000"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        assert shuffles_above_scan(transitions.deductible_detail_frame(spark, small_dir), "plan_enrollment") == 1
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_only_small_lookups_are_marked_for_a_broadcast(spark):
    def marked(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    lookup = spark.range(20).select(F.col("id"))
    assert marked(broadcast_small(lookup, 20)) and not marked(broadcast_small(lookup, 19))
