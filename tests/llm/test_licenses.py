import re

import pytest

from shortlist.llm import queries
from shortlist.llm.license_expressions import LICENSE_CATEGORIES, evaluate
from shortlist.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents

BASE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.mark.parametrize(
    ("expression", "tidied", "terms"),
    [
        ("MIT or GPL-2.0+", "MIT OR GPL-2.0+", "permissive"),
        ("MIT OR Apache-2.0 AND GPL-3.0", None, "permissive"),
        ("(MIT OR Apache-2.0) AND GPL-3.0", None, "copyleft"),
        (
            "((MIT)) AND (GPL-2.0 WITH GCC-exception-2.0)",
            "MIT AND GPL-2.0 WITH GCC-exception-2.0",
            "weak-copyleft",
        ),
        ("GPL-2.0 WITH Font-exception-2.0", None, "copyleft"),
        ("CC-BY-NC-SA-4.0", None, "restricted"),
        ("CC0-1.0 AND LicenseRef-own", None, "unknown"),
        ("(" * 5000 + "0BSD" + ")" * 5000, "0BSD", "public-domain"),
    ],
    ids=range(8),
)
def test_normalizes_and_classifies_expressions(expression, tidied, terms):
    result = evaluate(expression)
    assert (result.text, LICENSE_CATEGORIES[result.strictness]) == (
        tidied or expression,
        terms,
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "MIT OR",
        "AND MIT",
        "MIT ISC",
        "(MIT",
        "MIT)",
        "()",
        "(MIT OR ISC) WITH x",
        "A WITH b WITH c",
    ],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_spdx_tags_override_notices_and_grants_override_mentions(spark):
    # These license notices are synthetic test data.
    cases = {
        "/* é SPDX-License-Identifier: (MIT or GPL-2.0) */ CC BY-NC": (
            "permissive",
            1.0,
        ),
        "<!-- spdx-license-identifier: MPL-2.0-->": ("weak-copyleft", 1.0),
        "SPDX-License-Identifier: MIT AND\nISC": ("unknown", 0.25),
        "All rights reserved. Released under the MIT License.": ("permissive", 0.9),
        "Licensed under CC BY-NC 4.0.": ("restricted", 0.9),
        "An essay on the GNU General\nPublic License": ("copyleft", 0.5),
        "All rights reserved": ("restricted", 0.5),
        "Submit license forms; mit licenses": (None, 0.0),
        None: (None, 0.0),
    }
    rows = scan_licenses(documents(spark, [(None, text) for text in cases])).collect()
    assert [(row.terms, row.score) for row in rows] == list(cases.values())
    assert rows[0].expressions == ["MIT OR GPL-2.0"]
    assert [
        (finding.word, finding.label, finding.kind) for finding in rows[0].findings
    ] == [
        (1, "gpl", "tag"),
        (1, "mit", "tag"),
        (9, "cc-by", "mention"),
        (9, "cc-by-nc", "mention"),
    ]


def test_report_matches_brute_force_phrase_search(spark, small_dir, tmp_path):
    corpus_texts = [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    synthetic_texts = [
        "cc by cc_BY CC-by",
        "mit licenseé, éMIT license",
        "x " * 90_000 + "APACHE\x00license",
    ]
    texts = [*corpus_texts, *EDGE_CASE_TEXTS, *synthetic_texts]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.license_report(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (pos, label)
            for phrase, label in BASE_LABELS.items()
            for pos in range(len(words))
            if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
        ]
        positions = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        bounds = [min(positions, default=None), max(positions, default=None)]
        assert list(actual[doc_id].values())[1:6] == [
            len(words),
            len(matches),
            *bounds,
            ",".join(labels),
        ]
        assert set(labels) <= set(actual[doc_id]["labels"].split(","))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
