"""Tests for license scanning on text with injected license notices."""

import textwrap

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents, random_text
from tests.support import assert_rows_equal, get_physical_plan
from tillwater.llm import queries
from tillwater.llm.license_scan import LicenseScanner, scan_licenses
from tillwater.llm.license_templates import CUE_WORDS, TEMPLATES, Template

SCANNER = LicenseScanner(list(TEMPLATES), "|".join(CUE_WORDS), 0.8)


def scan_findings(text: str) -> list[tuple]:
    return [
        (finding.license, finding.match, finding.missing, finding.added)
        for finding in SCANNER.scan(text)
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_detects_every_template_when_wrapped_in_a_comment(template):
    notice = "\n * ".join(textwrap.wrap(template.text.upper().rstrip("."), 30))
    text = f"{random_text(200, 1)} /* {notice} */ {random_text(200, 2)}"
    [finding] = SCANNER.scan(text)
    assert (finding.license, finding.match) == (template.license, "exact")
    assert text[finding.start : finding.end] == notice


def test_matching_template_ranks_first_by_bytes_saved():
    words = (
        "this is free and unencumbered software released into the public domain".split()
    )
    (best_savings, best_index), (second_savings, _), *_ = SCANNER.ranking(
        [*random_text(40, 1).split(), *words]
    )
    assert (
        TEMPLATES[best_index].license == "Unlicense"
        and best_savings > 2 * second_savings
    )


def test_detects_verbatim_notice_when_noise_exceeds_bytes_saved():
    prefix, before, after, suffix = (
        random_text(150, seed) for seed in (134, 135, 17, 18)
    )
    text = f"{prefix[:400]} domain {before} All rights reserved. {after} domain {suffix[:400]}"
    assert scan_findings(text) == [("LicenseRef-All-Rights-Reserved", "exact", [], [])]


def test_reports_wording_differences_and_flags_material_ones_as_conflicting():
    assert scan_findings("Distributed under the MIT licence.")[0][:2] == (
        "MIT",
        "reworded",
    )
    assert scan_findings(
        "Licensed under the terms of the Apache License, Version 2.0"
    ) == [("Apache-2.0", "reworded", [], ["the", "terms", "of"])]
    assert scan_findings("It is not licensed under the MIT License") == [
        ("MIT", "conflicting", [], ["not"])
    ]
    assert scan_findings("Licensed under the Apache License, Version 1.1") == [
        ("Apache-2.0", "conflicting", ["2"], [])
    ]
    assert scan_findings("He lost his license, and all the seats were reserved.") == []


@pytest.mark.parametrize(
    "text",
    [
        "This isn't licensed under the MIT License.",
        "THIS ISN’T LICENSED UNDER THE MIT LICENSE.",
        "It is no longer licensed under the MIT License.",
        "It has never been\n * released under the MIT License.",
        "It is not distributed under the MIT License.",
        "No rights reserved.",
        "Some rights reserved.",
        "Licensed under CC SA 4.0.",
        "SPDX-License-Identifier: Homemade",
    ],
)
def test_negated_notice_or_different_license_name_is_conflicting(text):
    assert [finding.match for finding in SCANNER.scan(text)] == ["conflicting"]


@pytest.mark.parametrize(
    "lead", ["Like it or not.", "If not,", "# DO NOT EDIT\n#", "Say no"]
)
def test_ignores_negation_in_another_clause(lead):
    assert scan_findings(f"{lead} Licensed under the MIT License.") == [
        ("MIT", "exact", [], [])
    ]


def test_distinguishes_similar_spdx_tags_and_versions():
    notices = {
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-only",
        "LGPL-2.1-or-later": "# SPDX-License-Identifier: LGPL-2.1-or-later",
        "GPL-2.0-or-later": "Licensed under the GNU General Public License, version 2 or later.",
        "CC-BY-SA-3.0": "The text is licensed under CC BY-SA 3.0.",
    }
    assert scan_findings("\n".join(notices.values())) == [
        (name, "exact", [], []) for name in notices
    ]


def test_detects_each_notice_in_a_long_block_once():
    templates = [TEMPLATES[i * 7 % len(TEMPLATES)] for i in range(120)]
    findings = SCANNER.scan(" And then: ".join(template.text for template in templates))
    assert [(f.license, f.match) for f in findings] == [
        (t.license, "exact") for t in templates
    ]


def test_handles_edge_case_rows_and_custom_templates(spark):
    custom = Template("LicenseRef-House", "Shared under the house rules, edition 2.")
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(50_000, 1)} {custom.text}",
        f"Not {custom.text}",
    ]
    docs_df = documents(spark, texts).withColumn("licenses", F.lit("clash"))
    result_df = scan_licenses(
        docs_df, templates=[custom], cues=["house"], keep=["doc_id", "licenses"]
    )
    assert_rows_equal(
        result_df.select("doc_id", "licenses", F.size("findings")),
        [
            *((n, [], 0) for n in range(len(EDGE_CASE_TEXTS))),
            (11, [custom.license], 1),
            (12, [], 1),
        ],
    )
    assert scan_licenses(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="LicenseRef-House"):
        scan_licenses(docs_df, templates=[custom])


def test_query_detects_licenses_in_sample_corpus(spark, large_tables):
    phrases = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    texts = run_corpus_sql("SELECT doc_id, lower(text) FROM documents", large_tables)
    expected = [
        (doc_id, [name for name in phrases if phrases[name] in text])
        for doc_id, text in texts
    ]
    result_df = queries.document_licenses(spark, large_tables)
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
