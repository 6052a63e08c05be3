"""Tests for column expressions, using synthetic and deliberately dirty text."""

import re
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellarwork.functions import numbers, text
from cellarwork.functions.names import ASCII_REPLACEMENTS, normalize_name
from cellarwork.operators.transliteration import transliterate
from cellarwork.plans.cleaning import normalize_text_columns, transliterate_all_scripts
from tests.comparison import to_pandas


@pytest.fixture
def evaluate(spark):
    def run(column_fn, inputs):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(inputs), pa.string())})
        )
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return run


def test_parse_integer_truncates_and_returns_null_if_invalid_or_out_of_range(evaluate):
    valid_cases = {"87.5": 87, " 90\t": 90, "+88": 88, "-0.9": 0, "5.": 5, "1e2": 100}
    invalid_inputs = [
        "n/a",
        "88-90",
        "NaN",
        "",
        "12d",
        "0x1p3",
        "3000000000",
        "８８",
        "1,2",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(numbers.parse_integer, expected) == expected


def test_parse_amount_strips_commas_and_returns_null_if_invalid_or_infinite(evaluate):
    expected = {"1,200": 1200.0, "12,50": 1250.0, ".5": 0.5, "-5": -5.0}
    expected |= dict.fromkeys(["$20", "Infinity", "1e999", ",", "."])
    assert evaluate(numbers.parse_amount, expected) == expected


def test_normalize_name_lowercases_and_strips_accents_and_extra_whitespace(evaluate):
    expected = {
        " São \t Paulo\u00a0": "sao paulo",
        "Rose\u0301": "rose",
        "WEIẞ": "weiss",
        "L’Œuvre – “A”—B": 'l\'oeuvre - "a"--b',
        "Йошкар ガ": "йошкар ガ",
        " \u2003\n": None,
        None: None,
    }
    assert evaluate(normalize_name, expected) == expected


def test_normalize_name_maps_latin_letters_to_base_form(evaluate):
    def to_base_form(letter):
        decomposed = unicodedata.normalize("NFD", letter.lower())
        return ASCII_REPLACEMENTS.get(decomposed[0], decomposed[0])

    letters = [
        letter
        for letter in map(chr, range(0x2200))
        if unicodedata.name(letter.lower()[0], "").startswith("LATIN")
    ]
    normalized = evaluate(normalize_name, letters)
    assert normalized == {letter: to_base_form(letter) for letter in letters}
    assert all(
        old == new for old, new in evaluate(normalize_name, normalized.values()).items()
    )


def test_fingerprint_normalizes_case_punctuation_and_nulls(evaluate):
    normalized = evaluate(
        text.ignoring_punctuation, ["Good.", "GOOD!", "Goodé", "Good"]
    )
    assert list(normalized.values()) == ["good ", "good ", "good ", "good"]
    fingerprints = evaluate(
        lambda value: text.fingerprint(value, value, value), [None, ""]
    )
    assert fingerprints[None] == fingerprints[""]
    assert fingerprints[None].startswith("45ca31c3315a5978")


def test_words_extracts_lowercase_ascii_tokens(evaluate):
    expected = {
        "Rosé isn't dry, DRY": ["ros", "isn", "t", "dry", "dry"],
        "mint-like 89%": ["mint", "like"],
        "\u212a İ 123 !!": [],
        None: [],
    }
    assert evaluate(text.words, expected) == expected


def test_transliteration_matches_latin_spellings(spark):
    expected = {
        "Жёлтый ХУТОР": "zheltyi khutor",
        "ナコラミシサ": "nakoramishisa",
        "シャトー マッコ": "shato makko",
        "カ\u3099ラ": "gara",
        "Κτήμα": "ktema",
        "山水 Estate": "shan shui estate",
        " Château  Weiß ": "chateau weiss",
        "🍷": None,
        None: None,
    }
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(transliterate(df, {"name": "ascii"}).collect()) == expected


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "blank_dir", "empty_dir"])
def test_transliteration_changes_only_non_ascii_normalized_values(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    transliterated = (
        to_pandas(transliterate_all_scripts(spark, folder), "review_id")
        .to_numpy()
        .ravel()
    )
    normalized = (
        to_pandas(normalize_text_columns(spark, folder), "review_id").to_numpy().ravel()
    )
    for new, old in zip(transliterated, normalized, strict=True):
        assert new == old if old is None or old.isascii() else new.isascii()


def test_only_irregular_separators_are_replaced(evaluate):
    inputs = [
        "".join(chars)
        for length in range(6)
        for chars in product("A1 ,\n🍷", repeat=length)
    ]
    expected = {value: re.sub("[^A-Za-z0-9]+", " ", value).lower() for value in inputs}
    assert evaluate(text.ignoring_punctuation, inputs) == expected
    match_counts = {"ripe red fruit": 0, "ripe,  red fruit!": 2}
    assert (
        evaluate(
            lambda value: F.regexp_count(
                value, F.lit(text.IRREGULAR_SEPARATOR_PATTERN)
            ),
            match_counts,
        )
        == match_counts
    )
