import re
from itertools import pairwise
from random import Random
from textwrap import fill

import pyarrow.parquet as pq
import pytest

from cellarwork.errors import SettingError
from cellarwork.llm import license_templates as known
from cellarwork.llm import queries
from cellarwork.llm.license_scans import scan_licenses
from cellarwork.llm.license_templates import LicenseTemplate, default_templates
from tests.llm.corpus import (
    PYTHON_NODE,
    documents,
    sort_rows,
    physical_plan,
    generate_text,
    with_edge_case_rows,
)


def reference_match(left_words, right_words):
    a, b = (set(pairwise(words)) for words in (left_words, right_words))
    return 2 * len(a & b) / (len(a) + len(b)), len(a & b)


def reference_dice_similarity(line, templates, min_dice):
    """Return the best match's Dice score, comparing the line and its windows to every template."""
    texts = (line, *(template.text for template in templates))
    words, *tokenized_templates = (re.findall(r"\w+", text.lower()) for text in texts)
    windows = [
        words[i : i + len(tokens)]
        for tokens in tokenized_templates
        for i in range(len(words) - len(tokens) + 1)
        if reference_match(words[i : i + len(tokens)], tokens)[0] >= min_dice
    ]
    best_matches = (
        max(reference_match(x, tokens) for tokens in tokenized_templates)
        for x in (words, *windows)
    )
    return max(
        ((n, dice) for dice, n in best_matches if dice >= min_dice), default=(0, None)
    )[1]


def test_detects_licenses_regardless_of_position_and_formatting(spark):
    bsd = known.BSD_GRANT + "\n" + known.BSD_DISCLAIMER
    lgpl = known.GNU_GRANT.format(name="Lesser General Public License", version="2.1")
    licenses_by_text = {
        "".join(f" * {line}\n" for line in bsd.split("\n"))
        + generate_text(0, 300): ["BSD-2-Clause"],
        f"{generate_text(1, 200)}. {lgpl.replace('program', 'library')} {generate_text(2, 99)}": [
            "LGPL-2.1"
        ],
        f"All rights reserved.\n\n{known.MIT_GRANT}\n"
        * 2: ["MIT", "All-Rights-Reserved"],
        f"{generate_text(3, 30_000)}\nRELEASED under the MIT Licence!": ["MIT"],
        "Licensed under the MIT License\nLicensed under the ISC License": [
            "ISC",
            "MIT",
        ],
        "This work is licensed under the Acme License. The MIT campus is nice.": [],
    }
    rows = with_edge_case_rows(list(licenses_by_text))
    scanned_df = scan_licenses(documents(spark, rows, "license", "matches", "id"))
    actual = [
        (x.doc_id, x.license, [y.license for y in x.matches])
        for x in scanned_df.collect()
    ]
    expected = [(doc_id, licenses_by_text.get(text, [])) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, next(iter(x), None), x) for doc_id, x in expected
    )
    plan = physical_plan(scanned_df)
    assert "Exchange" not in plan and not PYTHON_NODE.search(plan)


def test_detects_license_statements_inside_longer_sentences(spark):
    # These notices are synthetic test data.
    mit = "This project is licensed under the MIT License"
    lgpl = "released under the GNU Lesser\n# General Public Licence, version 2.1"
    reserved = ("All-Rights-Reserved", "all rights reserved")
    expected = {
        f"{mit} - see the LICENSE file for details.": [("MIT", mit)],
        "Copyright 2024 Acme, all rights reserved.": [reserved],
        f"İzmir {generate_text(0, 50)} {lgpl} {generate_text(1, 50)}": [
            ("LGPL-2.1", lgpl)
        ],
        f"{mit} but for the logo, with all rights reserved by Acme": [
            ("MIT", mit),
            reserved,
        ],
        f"{generate_text(2, 50)}\n{mit}.": [("MIT", f"{mit}.")],
        "All the rights that MIT has reserved are licensed under the Acme License.": [],
    }
    actual = sorted(
        scan_licenses(documents(spark, list(enumerate(expected)))).collect()
    )
    assert [[(x.license, x.passage) for x in row.matches] for row in actual] == [
        *expected.values()
    ]


def test_detects_multiple_licenses_without_false_positives(spark):
    bsd2 = known.BSD_GRANT + known.BSD_DISCLAIMER
    bsd3 = "\n".join([known.BSD_GRANT, known.BSD_THIRD_CLAUSE, known.BSD_DISCLAIMER])
    bsd3 = bsd3.replace("the copyright holder", "Made Up Inc.")
    notices = (known.MIT_GRANT + known.MIT_TERMS, bsd2, known.MPL_NOTICE)
    expected = {
        f"\n{generate_text(0, 40)}\n".join(map(fill, notices)): [
            "BSD-2-Clause",
            "MIT",
            "MPL-2.0",
        ],
        "".join(notices): ["BSD-2-Clause", "MIT", "MPL-2.0"],
        bsd3: ["BSD-3-Clause"],
        f"{bsd3}{generate_text(1, 40)}\n{bsd2}": ["BSD-2-Clause", "BSD-3-Clause"],
    }
    actual = sorted(
        scan_licenses(documents(spark, list(enumerate(expected)))).collect()
    )
    assert [sorted(x.license for x in row.matches) for row in actual] == list(
        expected.values()
    )
    assert all(
        x.passage in text for row, text in zip(actual, expected) for x in row.matches
    )


def test_identifies_long_licenses_and_versions_by_title_or_notice(spark):
    apache = "Apache License\n  Version 2.0, January 2004\n  https://www.apache.org/licenses/"
    expected = {
        apache: "Apache-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        known.GNU_GRANT.format(name="General Public License", version="1"): "GPL-1.0",
        known.GNU_GRANT.format(
            name="Library General Public License", version="2"
        ): "LGPL-2.0",
    }
    rows = [
        (i, f"{header}\n\n{generate_text(i, 900)}") for i, header in enumerate(expected)
    ]
    actual = sorted(scan_licenses(documents(spark, rows)).collect())
    assert [match.license for row in actual for match in row.matches] == list(
        expected.values()
    )


def test_each_template_matches_its_own_license(spark):
    templates = default_templates()
    scanned_df = scan_licenses(
        documents(spark, [(i, x.text) for i, x in enumerate(templates)])
    )
    assert [row[1:3] for row in sorted(scanned_df.collect())] == [
        (x.license, 1.0) for x in templates
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng = Random(0)
    templates = [
        LicenseTemplate(f"L{n}", generate_text(n, n)) for n in (3, 6, 10, 16, 40, 90)
    ]
    texts = []
    for i in range(400):
        words = rng.choice(templates).text.split()
        sampled = [word for word in words if rng.random() > 0.05][
            rng.randrange(len(words)) // 2 :
        ]
        texts.append(
            " ".join([*sampled, generate_text(-i, rng.randrange(len(words)) // 2)])
        )
    actual = scan_licenses(
        documents(spark, list(enumerate(texts))), templates, min_dice
    ).collect()
    expected = [reference_dice_similarity(text, templates, min_dice) for text in texts]
    assert [row.dice for row in sorted(actual)] == expected
    assert 5 < expected.count(None) < 350


def test_accepts_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(SettingError, match="two words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("Short", "word")])


def test_detects_license_statements_in_sample_corpus(spark, data_dir):
    statements = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    actual = dict(
        queries.license_findings(spark, data_dir).select("doc_id", "license").collect()
    )
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        declared_licenses = [
            name for text, name in statements.items() if text in row["text"]
        ]
        assert actual[row["doc_id"]] in (declared_licenses or [None])
