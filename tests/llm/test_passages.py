"""Excerpts of benchmark passages in texts."""

from __future__ import annotations

import pytest

from tripflow.llm.decontaminate import find_leaks


@pytest.mark.parametrize("length, taken", [(59, 30), (500, 250), (500, 25)])
def test_long_excerpts_count_whatever_their_share(spark, length, taken):
    """Made-up passage of numbered words, and texts that quote much or little of it."""
    words = [f"word{i}" for i in range(length)]
    quoted = " ".join(["so", "it", "says", *words[10:10 + taken], "and", "more"])
    docs = spark.createDataFrame([(1, quoted), (2, " ".join(words[10:20]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r["leaks"] for r in find_leaks(docs, items).collect()}
    assert [(x["item_id"], round(x["overlap"], 6)) for x in found[1]] == [(7, round(taken / length, 6))]
    assert found[2] == []
