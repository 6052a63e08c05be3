"""Tokenize a corpus by caching the token ids of each distinct word.

Subword tokenizers never merge across the single space between two words, so a text's ids are the
concatenation of its words' ids. About 90% of the words in a corpus are repeats, and looking them up
in Arrow is far cheaper than tokenizing them again.
"""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellarwork.errors import SettingError
from cellarwork.llm.batches import get_bytes_and_offsets, slice_bounds

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHE_BYTES = 32 << 20
BYTES_PER_CALL = 128 << 10
WORDS_PER_ROW = 64
TEXT_SLICE_BYTES = 4 << 20

SPACE = 0x20
_BYTES = np.arange(256)
# Never split next to other whitespace, which in UTF-8 is a low byte or has one of these lead bytes,
# or after the marker U+2581, which ends in 0x81 and counts as a space for SentencePiece.
VALID_AFTER_SPLIT = (_BYTES > SPACE) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
VALID_BEFORE_SPLIT = (_BYTES > SPACE) & (_BYTES != 0x81)
# One leading space, then a word with no spaces that starts and ends with a visible character.
PLAIN_WORD = r"^ [^\pZ\pC▁]([^ ▁]*[^\pZ\pC▁])?$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise SettingError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(directory, name)


class WordCache:
    """Per-task cache of tokenized words, cleared when it exceeds ``MAX_CACHE_BYTES``."""

    def __init__(
        self, spark: SparkSession, tokenizer: Tokenizer, threads: int = 1
    ) -> None:
        space_token = tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._opens_word = np.array([token.startswith(space_token) for token in tokens])
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._threads = threads
        self._clear()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        words, word_offsets = _split_into_words(texts)
        encoded = words.dictionary_encode()
        positions = self._places(encoded.dictionary)
        ids = self._ids.take(positions[encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _clear(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _places(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and inserting any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._clear()
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        positions = np.full(len(unique_words), -1)
        positions[input_indices[hits]] = hits
        misses = np.flatnonzero(positions < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(unique_words.take(misses), PLAIN_WORD)
        )
        for mask, tokenize in (
            (is_plain, self._in_one_row),
            (~is_plain, self._one_by_one),
        ):
            new_words = unique_words.take(misses[mask])
            positions[misses[mask]] = len(self._words) + np.arange(len(new_words))
            batch_bounds = slice_bounds(
                pc.binary_length(new_words).to_numpy(), BYTES_PER_CALL
            )
            ids = [
                tokenize(new_words[start:stop].to_pylist())
                for start, stop in batch_bounds
            ]
            self._ids = pa.concat_arrays([self._ids, *ids])
            self._words = pa.concat_arrays([self._words, new_words])
        return positions

    def _in_one_row(self, words: list[str]) -> pa.ListArray:
        """Tokenize concatenated words, recovering their boundaries from the leading spaces.

        This costs a third less than tokenizing each word separately.
        """
        starts = range(0, len(words), WORDS_PER_ROW)
        rows = self._tokenize(
            ["".join(words[start : start + WORDS_PER_ROW]) for start in starts]
        )
        ids = np.fromiter(chain.from_iterable(rows), np.int32)
        offsets = np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _one_by_one(self, words: list[str]) -> pa.ListArray:
        return pa.array(self._tokenize(words), self._ids.type)

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        # The tokenizers library uses all cores unless the environment limits its thread count.
        os.environ["TOKENIZERS_PARALLELISM"] = str(self._threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(self._threads)
        batch = self._tokenizer.value.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in batch]


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words, including leading spaces, and each text's word offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = (
        VALID_BEFORE_SPLIT[data[spaces - 1]] & VALID_AFTER_SPLIT[data[spaces + 1]]
    )
    is_split[offsets - 1] = False
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(splits, offsets)
