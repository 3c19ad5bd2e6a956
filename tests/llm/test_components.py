"""Connected components of graphs with many links."""

from __future__ import annotations

from benefitlens.llm import components


def test_many_links_do_not_pass_through_the_driver(spark, monkeypatch):
    """Their files are small, so by their size Spark would send them to every machine."""
    plans, store = [], components.store
    monkeypatch.setattr(components, "store", lambda df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or store(df))
    links = spark.range(1, 400_001).selectExpr("id as a", "id - id % 5 as b")
    found = components.connected_components(links)
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
    assert found.where("component <> greatest(node - node % 5, if(node < 5, 0, 1))").isEmpty()
