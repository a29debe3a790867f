import pytest

from pitchdex.llm import queries
from pitchdex.llm.license_rules import RULES, LicenseRule
from pitchdex.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute, corpora

# These license notices are test data; they don't apply to this code.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photos CC BY, text CC-BY-NC-SA": ["cc-by", "cc-by-nc-sa"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General\n * Public License v2.1": ["lgpl-2.1"],
    "GNU General Public License as published by\n# the Free Software Foundation; either version 2"
    " of the License, or\n# (at your option) any later version": ["gpl-2.0-or-later"],
    "Dual: AGPLv3 or GPLv2": ["agpl-3.0", "gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "Copyright © 2020 Nobody. ALL RIGHTS RESERVED": ["copyright", "reserved"],
    "Tous droits réservés. Все права защищены.": ["reserved"],
    "This is not licensed under the GNU General Public License.": [],
    "It may not be used to train any generative AI.": ["no-ai-training"],
    "Wir fahren mit dem Zug; a permit license; the acc by far; small rights reserved": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = corpora.create_documents_df(spark, list(enumerate(NOTICES)))
    return {row.text: row for row in scan_licenses(docs_df).collect()}


@pytest.mark.parametrize("notice", NOTICES)
def test_detects_most_specific_license(scanned, notice):
    assert scanned[notice].licenses == NOTICES[notice]
    assert (0 < scanned[notice].score <= 1) == bool(NOTICES[notice])


def test_each_rule_pattern_contains_its_keyword():
    assert len(set(RULES)) == len(RULES) > 250
    assert [rule for rule in RULES if rule.keyword not in rule.pattern] == []


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        LicenseRule("inner", "b", "b", 50),
        LicenseRule("first", "b", "a b c", 50),
        LicenseRule("twin", "b", "a b c", 50),
        LicenseRule("beside", "c", "c d", 50),
        LicenseRule("weak", "d", "d e", 10),
        LicenseRule("freed", "e", "e", 5),
    ]
    row = scan_licenses(
        corpora.create_documents_df(spark, [(1, "x a b c d e")]), rules
    ).first()
    assert row.licenses == ["beside", "first", "freed"] and row.score == 0.5
    assert tuple(row.detections[0]) == ("first", 1, 50, 1, 4, False)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, [(1, "cc by")])
    )
    corpora.assert_passed_through(scan_licenses(docs_df), "score", "n_words")
    assert collect_rows(scan_licenses(corpora.create_documents_df(spark, []))) == []


def test_query_base_phrase_counts_match_brute_force(spark, stored, tmp_path):
    edge_cases = [
        None,
        "",
        "...",
        "cc",
        "by",
        "cc by cc_by CC\0BY écc by",
        "cc\u00a0by",
        "ALL RİGHTS",
    ]
    long_text = "word " * 400_000 + "all rights reserved, " * 5_000
    rows = stored("documents", "doc_id", "text") + [
        (None, text) for text in (*NOTICES, *edge_cases, long_text)
    ]
    corpora.create_documents_df(spark, rows + rows[:1]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_rows(queries.document_licenses(spark, str(tmp_path)))
    expected = [(doc_id, *brute.base_phrases(text)) for doc_id, text in rows + rows[:1]]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )
