"""Columns that stages use inside keep their names and values when documents have them, too."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHING = ("score", "lang_pred", "owner", "spans", "n_bytes", "n_removed", "n_spans", "kept_sha256", "size",
            "target", "source_size", "copies", "signature", "node", "component", "_copy", "_place", "count")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=lambda x: str(x)[:20])
def test_stage_keeps_other_columns(spark, name, stage):
    # Made-up texts, different enough to stay.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(30 + i)), "en", f"s{i % 2}", 1, *(f"{c}{i}" for c in CLASHING))
            for i in range(12)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(
        f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame(rows, schema)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.select("doc_id", *CLASHING).distinct().collect()
    assert found and {tuple(r) for r in found} <= {(r[0], *r[5:]) for r in rows}
