"""Source mixes of odd tables."""

from __future__ import annotations

from tripflow.llm.curriculum import mix_plan, mixed_documents


def test_sources_without_words_and_odd_rows(spark):
    rows = [(1, None, "empty"), (2, " ", "empty"), (3, "a b c", "told"), (3, "a b c", "told"), (None, "d e", None), (4, "w " * 50_000, "long")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id int, text string, source string, target double")
    plan = mix_plan(docs).collect()
    assert len(plan) == len(rows)
    for row in plan:
        assert row["taken"] == row["size"] * len(row["positions"]) and all(0 <= p <= 1 for p in row["positions"])
        assert row["source_size"] or (row["target"] == 0 and row["taken"] == 0)
    assert mixed_documents(docs).columns == [*docs.columns, "position"]
    assert mix_plan(docs.limit(0)).collect() == [] and mixed_documents(docs.limit(0)).collect() == []
