import struct
from random import Random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cellarwork.errors import SettingError
from cellarwork.llm import queries
from cellarwork.llm.sentencepiece_codec import decode_ids, encode_texts
from cellarwork.llm.sentencepiece_model import Kind, SentencePieceModel
from cellarwork.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import SYLLABLES, documents, sort_rows, with_edge_case_rows

FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "é",
    "日本",
    "🙂",
    "\xa0",
    "ﬁ",
    "Ａ",
    "<s>",
    "<sep>",
    "-",
    "7",
]


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size = len(payload)
    prefix = bytearray([field_number << 3 | 2])
    while size >= 0x80:
        size, low_bits = divmod(size, 0x80)
        prefix.append(low_bits | 0x80)
    return bytes([*prefix, size]) + payload


def build_unigram_model(byte_fallback, normalizer_spec):
    """Build a small serialized unigram model with synthetic scores."""
    rng = Random(0)
    texts = sorted(
        {"▁", "é", *"".join(SYLLABLES), *SYLLABLES, *(f"▁{x}" for x in SYLLABLES)}
    )
    pieces = [
        ("<unk>", 0, Kind.UNKNOWN),
        ("<s>", 0, Kind.CONTROL),
        ("</s>", 0, Kind.CONTROL),
    ]
    pieces += [("<sep>", 0, Kind.USER_DEFINED)]
    pieces += [(f"<0x{byte:02X}>", 0, Kind.BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(2, 9), Kind.NORMAL) for text in texts]
    serialized_pieces = b"".join(
        field(
            1, field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        )
        for text, score, kind in pieces
    )
    return (
        serialized_pieces
        + field(2, bytes([0x98, 0x02, byte_fallback]))
        + field(3, normalizer_spec)
    )


@pytest.fixture(params=["bpe", "unigram with bytes and NFKC", "plain unigram"])
def model_path(request, tmp_path):
    if request.param == "bpe":
        return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True)
    nfkc_spec = nfkc.serialized_normalizer_spec() + bytes([0x18, 1, 0x20, 1])
    is_plain = request.param == "plain unigram"
    (tmp_path / "small.model").write_bytes(
        build_unigram_model(not is_plain, b"" if is_plain else nfkc_spec)
    )
    return str(tmp_path / "small.model")


def test_encode_and_decode_match_sentencepiece_library(spark, model_path):
    rng = Random(0)
    reference = SentencePieceProcessor(model_file=model_path)
    texts = [
        "".join(rng.choices(FRAGMENTS + SYLLABLES, k=n % 40)) for n in range(1, 600)
    ]
    rows = with_edge_case_rows(
        [*texts, *(" " * n + "an" for n in range(40)), "<unk> <0x41>"]
    )
    encoded_df = encode_texts(
        documents(spark, rows, "ids", "id"), model_path, verify=True
    )
    encoded_rows = encoded_df.collect()
    expected = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    assert sort_rows(row[:2] for row in encoded_rows) == sort_rows(expected)
    assert all(
        row.has_parity and row.round_trips != (0 in row.ids) for row in encoded_rows
    )
    decoded_rows = decode_ids(encoded_df, model_path).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        (doc_id, reference.decode(ids) or "") for doc_id, ids in expected
    )


def test_decodes_arbitrary_token_ids(spark):
    path = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    rng = Random(1)
    reference = SentencePieceProcessor(model_file=path)
    sequences = [rng.choices([*range(400), 1, 2, 28705], k=6) for _ in range(300)] + [
        [1, 272, 2]
    ]
    rows = list(enumerate([*sequences, None, [], [272, None, -5, 10**6]]))
    actual = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    ).collect()
    expected = [*map(reference.decode, sequences), "", "", "the ⁇  ⁇  ⁇ "]
    assert [row.text for row in sorted(actual)] == expected


def test_verification_flags_round_trip_and_parity_failures(spark, monkeypatch):
    path = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    space_marker_row = encode_texts(
        documents(spark, [(1, "a▁b")]), path, verify=True
    ).first()
    assert space_marker_row.has_parity and not space_marker_row.round_trips
    whitespace_normalizer = SentencePieceModel.parse(
        build_unigram_model(False, b"")
    ).normalizer()
    monkeypatch.setattr(
        SentencePieceModel, "normalizer", lambda _: whitespace_normalizer
    )
    assert (
        not encode_texts(documents(spark, [(1, "a  b")]), path, verify=True)
        .first()
        .has_parity
    )
    assert decode_ids(encode_texts(documents(spark, []), path), path).collect() == []


def test_rejects_invalid_or_unsupported_models():
    for content in (
        b"",
        b"\x80",
        build_unigram_model(False, b"") + field(2, bytes([0x18, 3])),
    ):
        with pytest.raises(SettingError):
            SentencePieceModel.parse(content)


def test_sample_corpus_has_parity_and_round_trips(spark, data_dir):
    actual = queries.sentencepiece_ids(spark, data_dir).toArrow().to_pandas()
    assert actual["has_parity"].all() and actual["round_trips"].all()
    assert actual["doc_id"].is_unique and actual["n_tokens"].equals(
        actual["ids"].map(len)
    )
