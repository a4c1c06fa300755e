"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from hailstone.llm.arrays import list_array, lengths_to_offsets, text_slices
from hailstone.llm.tasks import map_column

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20
WORDS_PER_CALL = 256
WORD_CACHE_BYTES = 14 << 20

_WHITESPACE_PROBE = " It's  two\tWORDS,\n\nor 12 \x0b\x0c\r ́e ΟΔΟΣ - 語. "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document id. ``path`` must be readable from every executor.

    With ``specials_as_text``, special tokens that appear in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def named(
        cls, name: str, end_id: int, folder: str | None = None, **options: bool
    ) -> "Vocabulary":
        """Return the vocabulary for file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id, **options
        )

    def largest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode ``texts`` in batches, yielding the row slice, token ids and per-text token counts.

        The end id is appended to every text. Nulls are treated as empty strings.
        """
        encoder = _load_encoder(self.path, self.specials_as_text)
        for row_slice in text_slices(texts, SLICE_BYTES):
            ids, offsets = encoder.encode(
                texts[row_slice].fill_null("").cast(pa.string())
            )
            pa.default_memory_pool().release_unused()
            yield row_slice, np.insert(ids, offsets[1:], self.end_id), np.diff(
                offsets
            ) + 1

    def count(self, text: Column) -> Column:
        """Return the token count of each text, including the end id."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([lengths for _, _, lengths in self.encode(texts)])
            )

        return map_column(count_tokens, text, "long")


class _Encoder:
    """Encodes each distinct word once if the tokenizer discards whitespace; otherwise encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.uint32()))
        self._by_word = self._ids(_WHITESPACE_PROBE) == b"".join(
            map(self._ids, _WHITESPACE_PROBE.split())
        )
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        if (
            suffix
            and not tokenizer.model.unk_token
            and self._ids("a.") == self._ids("a .")
        ):
            self._is_marked[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return _to_ragged_array([self._ids(text) for text in texts.to_pylist()])
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        encodings = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return encodings.values.to_numpy(), encodings.offsets.take(
            word_lists.offsets
        ).to_numpy().astype(np.int64)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(match_indices) + np.arange(
            len(uncached_words)
        )
        words = pa.concat_arrays([self._words, uncached_words])
        encodings = pa.concat_arrays(
            [self._spellings, self._spell(uncached_words.to_pylist())]
        )
        # Cap the cache by keeping the earliest-seen words, which include the frequent ones.
        cache_slice = next(text_slices(words, WORD_CACHE_BYTES))
        self._words, self._spellings = words[cache_slice], encodings[cache_slice]
        return encodings.take(cache_indices)

    def _spell(self, words: list[str]) -> pa.ListArray:
        batch_encodings = {}
        if self._is_marked.any():
            alpha_words = [word for word in words if word.rstrip(".,;:!?").isalpha()]
            for start in range(0, len(alpha_words), WORDS_PER_CALL):
                batch_encodings |= self._encode_together(
                    alpha_words[start : start + WORDS_PER_CALL]
                )
        return list_array(
            *_to_ragged_array(
                [batch_encodings.get(word) or self._ids(word) for word in words]
            )
        )

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode alphabetic words in a single call and split the result at end-of-word tokens.

        Each word produces at least one such token, and trailing punctuation another. If the total
        exceeds that, the word boundaries are ambiguous and an empty dict is returned.
        """
        encoded = self._ids(" ".join(words))
        word_end_indices = np.flatnonzero(
            self._is_marked[np.frombuffer(encoded, TOKEN_ID_DTYPE)]
        )
        expected_counts = np.cumsum([2 - word.isalpha() for word in words])
        if len(word_end_indices) != expected_counts[-1]:
            return {}
        end_offsets = (
            (word_end_indices[expected_counts - 1] + 1) * TOKEN_ID_DTYPE.itemsize
        ).tolist()
        return {
            word: encoded[start:end]
            for word, start, end in zip(words, [0, *end_offsets], end_offsets)
        }

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


def _to_ragged_array(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        np.fromiter(map(len, encoded), np.int64, len(encoded))
        // TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE), lengths_to_offsets(lengths)


@cache
def _load_encoder(path: str, specials_as_text: bool) -> _Encoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return _Encoder(tokenizer)
