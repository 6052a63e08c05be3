"""All keys and passwords in this module are synthetic test data."""

import hashlib
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from cellarwork.llm import queries
from cellarwork.llm.queries_sql import SECRET_PATTERN_COUNTS
from cellarwork.llm.randomness import (
    ALPHABETS,
    infer_encoding,
    find_random_tokens,
    run_randomness_tests,
)
from cellarwork.llm.secret_scans import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    sort_rows,
    physical_plan,
    with_edge_case_rows,
)

KEY = "q7Xw2LpZ9vKd4RtB8mYc3HjN6fGs1UeA"
ORDINARY_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNS2000Variant",
    "src/main/resources/application",
    "a-very-long-article-title-from-2019",
    "MAX_NUMBER_OF_OPEN_CONNECTIONS",
    "Donaudampfschifffahrtsgesellschaft",
    "123e4567-e89b-12d3-a456-426614174000",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1Aa1",
    "31415926535897932384626",
    "-" * 40,
    "getElementsByName",
    "DEFAULT_PAGE_SIZE",
    "PROGRAMMATICALLY",
    "release-notes-2019",
]


def reference_pattern_spans(text, whole_matches=False):
    keyword_pattern = "(?i:(password|passwd|secret|token|api_?key))"
    patterns = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_regex_reference():
    fragments = [
        "PassWord",
        "api_key",
        "token",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
    ]
    fragments += ["AKIA", "-", "0123456789ab", "ABCDEFGH", "abc", "12345678", "."]
    rng, seen_kinds = Random(0), set()
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=20))
        spans = [span for span in find_secrets(text) if span.kind != "random"]
        assert spans == reference_pattern_spans(text)
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds == {"assign", "access", "hex"}


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_randomness_tests_are_calibrated_and_detect_random_keys(encoding):
    rng = Random(encoding)
    keys = ["".join(rng.choices(ALPHABETS[encoding], k=40)) for _ in range(600)]
    results = [run_randomness_tests(key, encoding) for key in keys]
    scores = np.array([(x.uniformity, x.runs, x.serial_correlation) for x in results])
    assert scores.mean(axis=0) == pytest.approx([0] * 3, abs=0.15)
    assert scores.std(axis=0) == pytest.approx([1] * 3, abs=0.15)
    assert np.mean([x.classes / x.class_freedom for x in results]) == pytest.approx(
        1, abs=0.15
    )
    assert np.mean([bool(find_random_tokens([key], 0.05)) for key in keys]) > 0.98
    assert infer_encoding(ALPHABETS[encoding]) == encoding


@pytest.mark.parametrize("token", ORDINARY_TOKENS)
def test_ordinary_tokens_are_not_flagged(token):
    assert find_secrets(f"see {token} here") == []


def test_random_token_detection_corrects_for_multiple_comparisons():
    short_key = KEY[:20]
    alpha = 2 * run_randomness_tests(short_key, "base62").p_value
    identifiers = [f"ordinaryIdentifierNumber{n}" for n in range(200)]
    assert find_random_tokens([short_key], alpha) == {short_key}
    assert find_random_tokens(
        [short_key, KEY + KEY.swapcase(), *identifiers], alpha
    ) == {KEY + KEY.swapcase()}


@pytest.mark.parametrize("length", range(16, 20))
def test_detects_short_keys_standalone_and_in_paths(length):
    rng = Random(length)
    keys = ["".join(rng.choices(ALPHABETS["base32"], k=length)) for _ in range(500)]
    detected = [
        find_secrets(f"see {key} here") == [("random", 4, 4 + length)] for key in keys
    ]
    assert np.mean(detected) > 0.85
    path = "services/incoming/notifications/"
    assert find_secrets(path + KEY[:length]) == [
        ("random", len(path), len(path) + length)
    ]


def test_redacts_short_key(spark):
    redacted_df = redact_secrets(
        documents(spark, [(0, f"enter {KEY[:16]} in the app")])
    )
    assert redacted_df.first().text == "enter [SECRET] in the app"


def test_detects_key_in_url_path():
    text = (
        f"🙂 https://example.com/services/incoming/notifications/{KEY} and secret={KEY}"
    )
    assert [(kind, text[start:end]) for kind, start, end in find_secrets(text)] == [
        ("random", KEY),
        ("assign", KEY),
    ]


def test_scans_and_redacts_edge_case_rows_without_shuffle(spark):
    hex_key = "9f86d081884c7d659a2feaa0c55ad015"
    redactions = {
        f"é token: x.{hex_key}.y, then {KEY}": "é token: [SECRET], then [SECRET]",
        "clean " * 50_000 + hex_key: "clean " * 50_000 + "[SECRET]",
    }
    rows = with_edge_case_rows(list(redactions))
    df = documents(spark, rows, "secrets", "id")
    scanned_df = scan_secrets(df)
    expected_spans = [
        (doc_id, list(map(tuple, find_secrets(text or "")))) for doc_id, text in rows
    ]
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in scanned_df.collect()
    ) == sort_rows(expected_spans)
    assert "Exchange" not in physical_plan(scanned_df)
    expected_redacted = [
        (doc_id, redactions.get(text, text), "extra", "extra") for doc_id, text in rows
    ]
    assert sort_rows(redact_secrets(df).collect()) == sort_rows(expected_redacted)
    assert scan_secrets(redact_secrets(documents(spark, []))).collect() == []


def test_sample_corpus_matches_sql_and_regex_reference(spark, data_dir):
    findings = queries.secret_findings(spark, data_dir).toArrow().sort_by("doc_id")
    assert_matches_sql(findings, data_dir, SECRET_PATTERN_COUNTS)
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for row, text in zip(findings.to_pylist(), texts):
        matches = reference_pattern_spans(text, whole_matches=True)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))


def test_findings_report_whole_matches_as_code_point_offsets(spark, tmp_path):
    expected = {
        "🙂 Api_Key' = 'hunter22'": "assign:2:22",
        "token=short passwd:sixsix": "assign:12:25",
        "token: secret: abcdefg": "assign:0:13",
        "secret=AKIA" + "0" * 24: "assign:0:35,access:7:35,hex:11:35",
        "AKIA" + "B" * 15 + " " + "a" * 23: "",
        None: "",
    }
    df = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    findings = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for row, spans in zip(findings, expected.values(), strict=True):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(map(spans.count, ("assign", "access", "hex")))
