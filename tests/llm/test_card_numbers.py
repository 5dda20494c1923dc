"""Card numbers beside other numbers."""

from __future__ import annotations

import pytest

from tripflow.llm.personal_data import find_personal_data

CARD = "4111 1111 1111 1111"


@pytest.mark.parametrize("before, after", [("12 ", ""), ("Nr 7 12 ", ""), ("", " 123"), ("é 2024-", " 12")])
def test_cards_in_longer_runs_of_digits(spark, before, after):
    """Made-up texts around a number that is reserved for tests; the others give the trees examples."""
    rows = [(i, f"card {CARD} of {i}" if i % 2 else f"order 41111111111111{i % 10}2 of {i}") for i in range(200)]
    docs = spark.createDataFrame([*rows, (1000, before + CARD + after)], "doc_id long, text string")
    row = find_personal_data(docs).filter("doc_id = 1000").first()
    assert ("card", len(before), len(before + CARD)) in [tuple(x) for x in row["certain"] + row["added"]]
