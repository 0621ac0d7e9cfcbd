import pytest

from loanstrata.llm import queries
from loanstrata.llm.licenses import RULES, Rule, Scanner, scan_licenses
from tests.llm import plain

LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0": {"apache-2"},
    "SPDX-License-Identifier: Apache-2.0": {"apache-2"},
    "the GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": {"gpl-2-or-later"},
    "Dual: AGPLv3 and the Mozilla Public License, v. 2.0": {"agpl-3", "mpl-2"},
    "version 3 of the GNU General Public License": {"gpl-3"},
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": {"cc-by-nc-sa"},
    "https://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa"},
    "CC BY-NC-ND 4.0": {"cc-by-nc", "cc-by-nc-nd"},
    "Use the 3-clause BSD license.": {"bsd-3-clause"},
    "Copyright (c) 2019 Nobody. Tous droits réservés.": {
        "copyright",
        "all-rights-reserved",
    },
    "This is free and unencumbered software released into the public domain.": {
        "unlicense"
    },
    "It is not licensed under the GNU General Public License.": set(),
    "It is not released under the MIT license.": {"mit"},
    "The poet took artistic license with the general public, mit Absicht.": set(),
    "thunder the mit licenses; acc by nc": set(),
}


@pytest.mark.parametrize("text", LICENSE_STATEMENTS)
def test_assigns_most_specific_license_labels(text):
    assert {
        match.label for match in Scanner(RULES).scan(text.encode())[1]
    } == LICENSE_STATEMENTS[text]


def test_rules_compile_and_have_literal_keywords():
    assert len({rule.pattern for rule in RULES}) > 500
    assert all(
        keyword.decode().isalnum() or keyword.decode() == "©"
        for rule in RULES
        for keyword in rule.keywords
    )


def test_match_is_suppressed_only_by_enclosing_match_of_equal_or_higher_priority():
    rule_specs = {
        "outer": ("<a> b c", 2),
        "inner": ("<b>", 2),
        "strong": ("<c>", 3),
        "overlap": ("c <d>", 1),
    }
    rules = [Rule(label, *spec, 1.0) for label, spec in rule_specs.items()] + [
        Rule("later", "a b <c>", 2, 1.0)
    ]
    matches = Scanner(rules).scan(b"x A, b-c d")[1]
    assert [match[:3] for match in matches] == [
        ("outer", 1, 4),
        ("overlap", 3, 5),
        ("strong", 3, 4),
    ]


def test_base_phrases_match_brute_force(spark, tmp_path):
    texts = [
        *plain.load_sample_texts().values(),
        *LICENSE_STATEMENTS,
        *plain.EDGE_CASE_TEXTS,
        "cc_by\nNC " * 20_000,
        "é cc by ncé",
    ]
    plain.documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.license_labels(spark, str(tmp_path)).collect()
    assert {row[:6] for row in actual} == {
        (doc_id, *plain.reference_license_scan(text))
        for doc_id, text in enumerate(texts)
    }
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    docs_df = plain.with_clashing_columns(
        plain.documents(spark, [(None, "CC0")] * 2)
    ).selectExpr("*", "'old' AS labels")
    assert (
        scan_licenses(docs_df).select("result", "labels").collect()
        == [("result", ["cc0"])] * 2
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()
