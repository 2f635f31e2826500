"""Tests for license detection, which distinguishes licenses by sentence order."""

from songlab.llm import queries
from songlab.llm.licenses import scan_licenses
from tests.checks import assert_same_rows, to_sorted_rows, stored
from tests.llm import corpora

# Abridged license notices with a fictitious copyright holder.
BSD_LICENSE = """/* Copyright (c) 2001 A. Person. All rights reserved.
 *
 * Redistribution and use in source
 * and binary forms are permitted provided that these conditions are met:
 * 1. Redistributions of source code must retain this notice.
 * 2. Redistributions in binary form must reproduce this notice.
"""
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. The name may not be used to endorse or promote products.\n"
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "

CASES = {
    BSD_LICENSE: (["BSD-2-Clause"], "permissive"),
    BSD_LICENSE + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_LICENSE
    + "Something else.\n"
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    "# SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "MIT LICENCE or GPLv3. See the GNU General Public License.": (
        ["MIT", "GPL-3.0"],
        "copyleft",
    ),
    "Under the GNU Lesser General Public License, v. 2.1.": (["LGPL"], "copyleft"),
    "The Mozilla Public License, v. 2.0.": (["MPL-2.0"], "copyleft"),
    "Creative Commons Attribution-NonCommercial 4.0": (["CC-BY-NC"], "restricted"),
    "This is not released under the MIT License.": ([], "unknown"),
    "Tous droits réservés.": (["All-Rights-Reserved"], "proprietary"),
    "Submit license plates for example.": ([], "none"),
    "Filler. " * 20_000 + "CC0": (["CC0"], "public_domain"),
    **dict.fromkeys(corpora.EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_license_notices_per_row(spark):
    documents_df = corpora.table(spark, [(None, text) for text in CASES] * 2)
    scanned_df = scan_licenses(corpora.with_conflicting_columns(documents_df))
    corpora.assert_conflicting_columns_preserved(scanned_df, "licenses")
    expected = [(text, *classification) for text, classification in CASES.items()] * 2
    assert_same_rows(
        scanned_df.select("text", "licenses", "license_category"), expected
    )


def test_detects_all_sample_corpus_notices_without_false_positives(
    spark, small_catalog
):
    license_ids = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    texts = to_sorted_rows(
        stored(small_catalog, "documents").select(["doc_id", "text"])
    )
    expected = [
        (n, [license_ids[notice] for notice in license_ids if notice in text])
        for n, text in texts
    ]
    licenses_df = queries.document_licenses(spark, small_catalog)
    assert_same_rows(licenses_df.select("doc_id", "licenses"), expected)
