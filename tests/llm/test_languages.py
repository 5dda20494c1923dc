"""Filters on identified languages."""

from __future__ import annotations

import corpus_pipeline


def test_each_text_is_identified_once(spark, small_dir, capsys):
    """A filter on the language must not bring a second Python step over the same texts."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    corpus_pipeline.keep_known_languages(spark, docs, small_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
