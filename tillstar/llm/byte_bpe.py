"""Byte-level BPE tokenization using a tokenizer file from the ``tokenizers`` library.

``tiktoken`` is five times faster, but merges by token rank instead of by a merge list and has its
own Unicode tables. It is used for short Latin-script lines when the vocabulary guarantees that
both libraries give the same result.
"""

import json
import os
import re
from functools import cached_property, partial

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillstar.llm.arrays import Texts
from tillstar.llm.word_cache import WordCache

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SHORT_LATIN = re.compile(r"[\x00-\u024f]{,4096}")


class ByteLevelEncoder:
    """Encodes texts to the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Tokenization must be lossless; a tokenizer that normalises, adds or strips
    anything raises ``ValueError``.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level tokenizers are supported")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._definition = tokenizer_json
        self._added = {token["id"]: token["content"].encode() for token in added_tokens}
        self._ranks = (
            _ranks(tokenizer)
            if _can_merge_by_rank(tokenizer, config["model"])
            else None
        )
        # A byte-level vocabulary represents each byte as one character.
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | self._added
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        # A space starts a token unless more whitespace or an added token may follow it.
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_WIDE_SPACE_LEADS, *(text[0] for text in self._added.values())]
        ] = False

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets into them."""
        return self._cache.encode(texts)

    def _segment(self, line: str) -> list[int]:
        has_added_token = any(text in line.encode() for text in self._added.values())
        if self._ranks and _SHORT_LATIN.fullmatch(line) and not has_added_token:
            return self._ranked.encode_ordinary(line)
        return self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[
            0
        ].ids

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[self._opens_word[data[spaces + 1]]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _ranked(self) -> Encoding:
        return Encoding(
            "ranked",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            partial(map, self._segment), self._token_bytes, self._word_starts
        )


def _can_merge_by_rank(tokenizer: Tokenizer, model: dict) -> bool:
    """Check whether always merging the adjacent pair with the lowest id matches the merge list.

    This holds if ids increase in merge order and every token encodes to itself, since a token can
    then only be produced by its listed pair.
    """
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    ordinary_tokens = model["vocab"].keys() - map(
        str, tokenizer.get_added_tokens_decoder().values()
    )
    return (
        merged_ids == sorted(set(merged_ids))
        and len(ordinary_tokens) == 256 + len(merged_ids)
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in ordinary_tokens)
    )


def _ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    codepoint_to_byte = dict(enumerate(sorted({*range(256)} - _PRINTABLE), start=256))
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }
