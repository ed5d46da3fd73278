"""Batch encoding of texts into token ids with the `tokenizers` library."""

from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streamguard.llm.arrays import lengths_to_offsets, concat_ranges

_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 128
# Delimits words within one tokenizer call. It is rare in text; a batch that contains it is re-encoded word by word.
_SEPARATOR = "^"


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer treats whitespace only as a word delimiter, as many do, each distinct word is encoded once and
    stored in a size-bounded cache. This is about ten times as fast as encoding every text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._encode(_SEPARATOR)
        self.by_word = len(self._divider) == 1 and self._ignores_white_space()
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        if not self.by_word:
            token_ids, lengths = self._encode_each(texts.to_pylist())
            return token_ids, lengths_to_offsets(lengths)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        word_ids = words.indices.to_numpy()
        lengths = lengths[word_ids]
        return (
            self._ids[concat_ranges(starts[word_ids], lengths)],
            lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()],
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any that are missing."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            batches = (
                new_words[i : i + _WORDS_PER_CALL].to_pylist()
                for i in range(0, len(new_words), _WORDS_PER_CALL)
            )
            token_ids, lengths = zip(*map(self._encode_words, batches))
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = np.concatenate([self._ids, *token_ids])
            self._bounds = np.concatenate(
                [self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(lengths))]
            )
        return cache_indices

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = np.array(
            self._encode(f" {_SEPARATOR} ".join([*words, ""])), np.uint32
        )
        is_separator = token_ids == self._divider[0]
        if np.count_nonzero(is_separator) != len(words):
            return self._encode_each(words)
        return (
            token_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._encode(text) for text in texts]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ignores_white_space(self) -> bool:
        """Check that whitespace between any character classes splits pre-tokens without adding to or changing them."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            token.content.split() != [token.content] for token in added_tokens
        ):
            return False
        samples = ["a", "É", "7", ".", "'s", ""]
        return all(
            self._pieces(left + whitespace + right)
            == self._pieces(left) + self._pieces(right)
            for left, whitespace, right in product(
                samples, [*" \t\n\x0b\x0c\r", "  "], samples
            )
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
        ]
