"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
import string
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from marketloom.llm.corpus import batched_arrow_udf, utf8_bytes

# Bytes of text to encode per batch. Encoding needs about ten times as much memory.
BATCH_BYTES = 6 * 2**20

_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 256

# Tokenizers that add a prefix or merge across words encode this differently when it is pre-split.
_PROBE_TEXT = (
    "It's  one, 2.5 ...\n\nof the U.S. émigrés! \n of\nthe\tsea.\nΟΔΟΣ ΟΔΟΣ, end "
)

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_IS_ASCII_LETTER = np.array([chr(n) in string.ascii_letters for n in range(256)])


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def broadcast_vocabulary(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(file).read_text(encoding="utf-8"))


def ids_crc32(ids: str) -> Column:
    """Compute the CRC-32 of a token id array, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return batched_arrow_udf(compute_checksums, "long")(ids)


class Encoder:
    """A caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, plus an end id.

    Most words in a corpus are repeats, so texts are pre-split at the tokenizer's own boundaries and
    only uncached words are tokenized. If pre-splitting would change the ids, full texts are
    tokenized instead. As in the library, a special token's string in the text is encoded as that
    token's id.
    """

    def __init__(self, vocabulary_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Words are deduplicated before reaching the model, so its cache only adds overhead.
            self._tokenizer.model._resize_cache(0)
        self._end_id = end_id
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.strip() for token in added_tokens]
        punctuation = set(string.punctuation).difference("'", *self._added)
        self._is_mark = np.array([chr(n) in punctuation for n in range(256)])
        self._spelling = self._letter_spelling()
        probe = _PROBE_TEXT + " x".join(token.content for token in added_tokens)
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._may_cut = self._encode(pa.array([probe]), cut=True)[0].as_py() == [
            *expected_ids,
            end_id,
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null."""
        return self._encode(texts, self._may_cut)

    def _encode(self, texts: pa.Array, cut: bool) -> pa.ListArray:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = (
            _word_starts(data, self._is_mark) if cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        terminated_ids = np.insert(ids.values.to_numpy(), bounds[1:], self._end_id)
        return pa.ListArray.from_arrays(
            bounds + np.arange(len(bounds), dtype=np.int32), terminated_ids
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids for each distinct word, tokenizing only cache misses.

        The cache keeps the first words seen, since frequent words tend to appear early.
        """
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        indices = np.full(len(distinct_words), -1)
        indices[matches[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(indices < 0)
        is_latin = pc.match_substring_regex(
            distinct_words.take(cache_misses), f"^ ?[{_LATIN_LETTERS}]+$"
        )
        is_latin = is_latin.to_numpy(zero_copy_only=False) & bool(self._spelling)
        order = np.append(cache_misses[is_latin], cache_misses[~is_latin])
        indices[order] = len(self._words) + np.arange(len(order))
        new_words = distinct_words.take(order)
        num_latin = is_latin.sum()
        new_ids = self._merge(new_words[:num_latin]), self._tokenize(
            new_words[num_latin:]
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])[:_REMEMBERED_WORDS]
        self._ids = ids[:_REMEMBERED_WORDS]
        return ids.take(indices)

    def _letter_spelling(self) -> list[str]:
        """Build a translation table from letters and a leading space to their model input form.

        Return an empty list if the tokenizer does not keep runs of letters intact.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        char_map = ["".join(preprocess(chr(n))) for n in range(256)]
        char_map[ord(" ")] = "".join(preprocess(" a")).removesuffix(char_map[ord("a")])
        probes = _LATIN_LETTERS * 2, " " + _LATIN_LETTERS[::-1]
        preserves_runs = all(
            preprocess(probe) == [probe.translate(char_map)] for probe in probes
        )
        return (
            char_map
            if preserves_runs and not any(map(str.isalpha, self._added))
            else []
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Tokenize Latin-letter words directly, skipping costly normalization and splitting."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_pylist():
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [np.zeros(0, np.int32)], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _word_starts(data: np.ndarray, is_punctuation: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries in UTF-8 bytes.

    Boundaries fall where whitespace begins, after a single newline followed by a letter, and
    between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    inner = data[2:-1]

    space_offsets = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    may_follow_unicode_space = (prev_bytes >= 0x80) & np.isin(
        data[space_offsets - 2], _UNICODE_SPACE_BYTES
    )
    space_starts = space_offsets[(prev_bytes > ord(" ")) & ~may_follow_unicode_space]
    is_boundary[space_starts] = True

    line_starts = space_starts[data[space_starts] == ord("\n")] + 1
    is_boundary[line_starts[_IS_ASCII_LETTER[data[line_starts]]]] = True

    punctuation_offsets = np.flatnonzero(is_punctuation[inner]) + 2
    is_boundary[
        punctuation_offsets[_IS_ASCII_LETTER[data[punctuation_offsets - 1]]]
    ] = True
    return is_boundary
