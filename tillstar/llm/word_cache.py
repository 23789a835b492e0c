"""Tokenization with a per-word cache of token ids.

Subword tokenizers never merge across certain spaces, and about 90% of words are repeats, so cache
lookups are several times faster than tokenizing whole texts and give the same result.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import Texts, sizes_to_offsets

# Together these limit a cache to about 40 MB.
_MAX_WORDS = 170_000
_MAX_WORD_BYTES = 32
# Uncached words are batched into lines of this many, which halves tokenization time per word.
_WORDS_PER_LINE = 64


@dataclass
class WordCache:
    """A tokenizer that caches the token ids of each word.

    ``segment`` returns the token ids of each input text, ``token_bytes`` holds the byte length of
    each token, and ``find_cuts`` returns the byte offsets that no token can span.
    """

    segment: Callable[[list[str]], Iterable[list[int]]]
    token_bytes: np.ndarray
    find_cuts: Callable[[np.ndarray], np.ndarray]
    known: dict[bytes, bytes] = field(default_factory=dict)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets into them."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[self.find_cuts(texts.data)] = is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        ids, offsets = Texts.of(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(np.int32),
            offsets[np.searchsorted(word_offsets, texts.bounds)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of the distinct ``words``, tokenizing any cache misses."""
        cached_ids = pa.array(
            list(map(self.known.get, _as_bytes(words))), pa.large_binary()
        )
        is_miss = cached_ids.is_null()
        new_words = Texts.of(words.filter(is_miss))
        new_ids = self._segment_words(new_words)
        # Frequent words are cached early, so evict the newest entries first.
        for _ in range(
            min(len(self.known) + len(new_ids) - _MAX_WORDS, len(self.known))
        ):
            self.known.popitem()
        entries = zip(_as_bytes(new_words.to_arrow()), _as_bytes(new_ids))
        self.known.update(
            compress(entries, np.diff(new_words.bounds) <= _MAX_WORD_BYTES)
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _segment_words(self, words: Texts) -> pa.Array:
        line_breaks = ~np.isin(words.bounds, self.find_cuts(words.data))
        line_breaks[::_WORDS_PER_LINE] = True
        lines = (
            Texts(words.data, words.bounds[line_breaks])
            .to_arrow()
            .cast(pa.large_string())
        )
        ids = np.fromiter(
            chain.from_iterable(self.segment(lines.to_pylist())), np.int32
        )
        offsets = np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), words.bounds)
        return Texts(ids.view(np.uint8), 4 * offsets).to_arrow()


def _as_bytes(column: pa.Array) -> list[bytes]:
    return column.to_numpy(zero_copy_only=False).tolist()
