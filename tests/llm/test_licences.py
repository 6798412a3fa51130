"""Evaluate the licence classifier on synthetic notices held out from training."""

import pyarrow.parquet as pq
import pytest

from courtcast.llm import queries
from courtcast.llm.licences import UNKNOWN, find_licences, train_licence_model
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_sentence

HELD_OUT_CASES = {
    "This library is open source and ships under the MIT licence.": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not\n'
    "use this file except in compliance with the License.": ["Apache"],
    "# You may redistribute this tool under the terms of the GNU Lesser General\n"
    "# Public License, either version 2.1 or any later version.": ["LGPL"],
    "The server is covered by the GNU Affero General Public License.": ["AGPL"],
    "Our firmware is distributed under the GNU General Public License v2.": ["GPL"],
    "// SPDX-License-Identifier: MPL-2.0": ["MPL"],
    "Photos on this page are licensed under CC BY-SA 2.0 unless noted.": ["CC-BY-SA"],
    "The data set is shared under the CC BY-NC-SA 4.0 license.": ["CC-BY-NC"],
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "This work is licensed under the Frobnitz Community License.": [UNKNOWN],
    "Released under the Walrus Public License, version 3.": [UNKNOWN],
    "He met the general in public, and they flew an Apache to MIT.": [],
    "A fishing license costs ten dollars under the new rules.": [],
    "We reserved a table for all of us.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    """Train on an empty corpus so that only the built-in examples are used."""
    return train_licence_model(make_documents_df(spark, []))


def test_sample_documents_match_keyword_search(spark, data_root):
    keywords = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general",
        "MIT": "mit license",
        "proprietary": "rights reserved",
    }
    expected = [
        (
            doc["doc_id"],
            [family for family in keywords if keywords[family] in doc["text"].lower()],
        )
        for doc in pq.read_table(data_root / "sf0.1" / "documents.parquet").to_pylist()
    ]
    assert_rows(
        queries.licence_notices(spark, str(data_root / "sf0.1")).drop("notices"),
        expected,
    )


def test_classifies_held_out_notices(spark, model):
    rows = (
        find_licences(make_documents_df(spark, enumerate(HELD_OUT_CASES)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(HELD_OUT_CASES, (row.families for row in rows))) == HELD_OUT_CASES


def test_family_is_unknown_without_template_match(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "Permission is hereby granted, free of charge, to any person")]
    )
    notices_df = find_licences(docs_df, model).selectExpr("inline(notices)")
    assert_rows(notices_df.select("predicted", "family"), [("MIT", UNKNOWN)])


def test_handles_edge_case_rows(spark, model):
    long_text = random_sentence(150_000, "long")
    notice = "Released under the MIT License"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (None, notice),
        (9, f"{long_text}\r\n{notice}.\n"),
    ]
    licences_df = find_licences(make_documents_df(spark, rows), model)
    assert licences_df.count() == len(rows)
    spans_df = licences_df.selectExpr("doc_id", "inline(notices)").select(
        "doc_id", "family", "start", "end"
    )
    assert_rows(
        spans_df,
        [(None, "MIT", 0, 30)] * 2
        + [(9, "MIT", len(long_text) + 2, len(long_text) + 32)],
    )
    assert (
        find_licences(make_documents_df(spark, [(1, None)]), model).first().families
        == []
    )
    assert find_licences(make_documents_df(spark, []), model).isEmpty()
