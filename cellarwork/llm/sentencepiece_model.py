"""Parse a SentencePiece model file and convert it to tokenizers library components."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from cellarwork.errors import SettingError

MARKER = "▁"

# Field numbers from the published sentencepiece_model.proto, grouped by message.
MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer"}
PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
TRAINER_FIELDS = {
    3: "algorithm",
    24: "marker_is_suffix",
    35: "byte_fallback",
    44: "unknown_text",
}
NORMALIZER_FIELDS = {
    2: "character_map",
    3: "adds_prefix",
    4: "squeezes",
    5: "marks_spaces",
}
UNIGRAM, BPE = 1, 2
# Protobuf wire types: varint, and the byte widths of the fixed-size types.
VARINT, FIXED_WIDTHS = 0, {1: 8, 5: 4}


class Kind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: Kind


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE model. A piece's id is its index in ``pieces``."""

    serialized: bytes
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "SentencePieceModel":
        pieces, options = [], {}
        for name, message in _fields(serialized, MODEL_FIELDS):
            if name == "piece":
                piece = dict(_fields(message, PIECE_FIELDS))
                (score,) = struct.unpack("<f", piece.get("score", bytes(4)))
                pieces.append(
                    Piece(piece["text"].decode(), score, Kind(piece.get("kind", 1)))
                )
            else:
                field_names = TRAINER_FIELDS if name == "trainer" else NORMALIZER_FIELDS
                options.update(_fields(message, field_names))
        algorithm = options.get("algorithm", UNIGRAM)
        if not pieces or algorithm not in (UNIGRAM, BPE):
            raise SettingError("This is not a unigram or BPE SentencePiece model.")
        spans_words = any(MARKER in piece.text.lstrip(MARKER) for piece in pieces)
        if (
            spans_words
            or options.get("marker_is_suffix")
            or not options.get("marks_spaces", True)
        ):
            raise SettingError(
                "Only models that mark the start of each word are supported."
            )
        return cls(
            serialized,
            pieces,
            algorithm,
            byte_fallback=bool(options.get("byte_fallback", False)),
            unknown_surface=options.get("unknown_text", " ⁇ ".encode()),
            character_map=options.get("character_map", b""),
            adds_prefix=bool(options.get("adds_prefix", True)),
            squeezes_spaces=bool(options.get("squeezes", True)),
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Return a normalizer that maps characters and removes extra spaces, or None if unused."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {MARKER}]+\z"), ""))
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text that already has its leading space."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        steps = [pre_tokenizers.Metaspace(MARKER, "never", split=False)]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literals such as "<0x41>" so they do not match the byte piece of that name.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        symbols = [
            p.text.replace(MARKER, " ")
            for p in self.pieces
            if p.kind == Kind.USER_DEFINED
        ]
        tokenizer.add_tokens([AddedToken(text) for text in symbols if " " not in text])
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) for each token id."""
        special_surfaces = {Kind.CONTROL: b"", Kind.UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == Kind.BYTE
                else special_surfaces.get(kind, text.replace(MARKER, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(Kind.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Reserved pieces are prefixed with a space so they never match: pre-tokenized text has none.
        """
        reserved = (Kind.UNKNOWN, Kind.CONTROL, Kind.UNUSED)
        vocab = [
            (" " * (kind in reserved) + text, score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges because the model file does not store them.

        Two pieces merge if their concatenation is a piece, highest score first. SentencePiece
        breaks ties by merging leftmost, so the pair with the longer left part ranks first.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == Kind.NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [pair for pair in splits if all(part in scores for part in pair)]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield the name and value (int or raw bytes) of each protobuf field in ``field_names``."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == VARINT:
            value = _read_varint(stream)
        else:
            value = stream.read(FIXED_WIDTHS.get(wire_type) or _read_varint(stream))
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise SettingError("The SentencePiece model file is cut short.")
