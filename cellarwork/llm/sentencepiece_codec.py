"""Encode and decode a corpus with a SentencePiece model, using the tokenizers library.

The model file is read once on the driver and broadcast. No shuffle is required.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellarwork.llm.batches import map_texts
from cellarwork.llm.sentencepiece_model import MARKER, SentencePieceModel
from cellarwork.llm.word_cache import TEXT_SLICE_BYTES, WordCache

THREADS = 2
# The surrogateescape handler maps each invalid UTF-8 byte to one of these code points.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_texts(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    threads: int = THREADS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, using ``threads`` per task.

    ``verify`` adds two columns: ``has_parity``, whether the SentencePiece library produces the same
    ids, and ``round_trips``, whether decoding reproduces the normalized text. The latter is false
    for texts containing the marker U+2581, which decodes as a space. Null and empty texts produce
    no token ids. Duplicate rows are preserved.
    """
    model = SentencePieceModel.parse(Path(model_path).read_bytes())
    spark = docs.sparkSession
    cache = WordCache(spark, model.tokenizer(), threads)
    reference = spark.sparkContext.broadcast(
        SentencePieceProcessor(model_proto=model.serialized)
    )
    normalizer = model.normalizer()
    adds_prefix = model.adds_prefix
    decoder = _Decoder(model)

    def encode(texts: pa.Array) -> list:
        normalized = texts
        if normalizer is not None:
            normalized = pa.array(
                map(normalizer.normalize_str, texts.to_pylist()), texts.type
            )
        ids = cache.encode(
            _with_leading_space(normalized) if adds_prefix else normalized
        )
        if not verify:
            return [ids]
        has_parity = [
            reference.value.encode(text) == text_ids.values.to_numpy().tolist()
            for text, text_ids in zip(texts.to_pylist(), ids)
        ]
        return [
            ids,
            has_parity,
            pc.equal(decoder.to_bytes(ids), normalized.cast(pa.binary())),
        ]

    schema = "ids array<int>" + (
        ", has_parity boolean, round_trips boolean" if verify else ""
    )
    return map_texts(docs, id_column, text_column, encode, schema, TEXT_SLICE_BYTES)


def decode_ids(
    encoded: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id and the ``text`` decoded from its token ids.

    Control pieces are skipped, and each byte piece outside a valid UTF-8 sequence becomes U+FFFD.
    A null or empty list decodes to an empty string. Null and out-of-vocabulary token ids decode as
    the unknown piece.
    """
    decoder = _Decoder(SentencePieceModel.parse(Path(model_path).read_bytes()))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        raw_bytes = decoder.to_bytes(ids)
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in raw_bytes.to_pylist()
            )
            return pa.array(
                [text.translate(INVALID_BYTE_REPLACEMENTS) for text in texts],
                pa.string(),
            )

    return encoded.select(
        id_column, decode(F.coalesce(ids_column, F.array())).alias("text")
    )


def _with_leading_space(texts: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )


class _Decoder:
    """Lookup-table decoder. Each piece has a second entry for use at the start of a text."""

    def __init__(self, model: SentencePieceModel) -> None:
        surfaces = [*model.surfaces(), model.unknown_surface]
        leading_surfaces = list(surfaces)
        if model.adds_prefix or model.squeezes_spaces:
            for piece_id, piece in enumerate(model.pieces):
                leading_surfaces[piece_id] = surfaces[piece_id][
                    piece.text.startswith(MARKER) :
                ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._is_visible = np.array(list(map(bool, surfaces)))

    def to_bytes(self, ids: pa.ListArray) -> pa.Array:
        num_entries = len(self._is_visible)
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < num_entries), flat_ids, num_entries - 1
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        visible = np.append(np.flatnonzero(self._is_visible[indices]), len(indices))
        first_visible = visible[np.searchsorted(visible, offsets[:-1])]
        indices[first_visible[first_visible < offsets[1:]]] += num_entries
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(indices)), b""
        )
