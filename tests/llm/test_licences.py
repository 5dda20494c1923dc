"""Licences recognised by standard file headers and by how their texts begin."""

from __future__ import annotations

import pytest

from tripflow.llm.license_scan import scan_licences

HEADER = """/* This {kind} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {name} as published by
 * the Free Software Foundation; either version {version}{rest} any later version. */"""
OF_THE_LICENCE, SHORT = " of the License, or (at your option)", ", or (at your option)"

TEXTS = {
    HEADER.format(kind="library", name="Lesser General Public License", version="2.1", rest=OF_THE_LICENCE): "lgpl-2.1",
    HEADER.format(kind="library", name="Library General Public License", version="2", rest=OF_THE_LICENCE): "lgpl-2.0",
    HEADER.format(kind="program", name="General Public License", version="2", rest=OF_THE_LICENCE): "gpl-2.0",
    HEADER.format(kind="program", name="General Public License", version="2", rest=SHORT): "gpl-2.0",
    HEADER.format(kind="program", name="General Public License", version="3", rest=OF_THE_LICENCE): "gpl-3.0",
    HEADER.format(kind="program", name="Affero General Public License", version="3", rest=OF_THE_LICENCE): "agpl-3.0",
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999\n": "lgpl-2.1",
    "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n": "gpl-2.0",
    "Mozilla Public License Version 2.0\n====\n1. Definitions\n": "mpl-2.0",
}


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(text,) for text in TEXTS], "text string")
    return {r["text"]: r["licence"] for r in scan_licences(docs).collect()}


@pytest.mark.parametrize("text, label", TEXTS.items())
def test_headers_and_titles(found, text, label):
    assert found[text]["notices"] == [label]
