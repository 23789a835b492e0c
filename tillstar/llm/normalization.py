"""SentencePiece normalisation that tracks the source offset of every output byte."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import Texts, sizes_to_offsets, concat_ranges

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")


class AlignedTexts(NamedTuple):
    """Normalised texts with the source offset of each byte and of the end of each text."""

    texts: Texts
    origins: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """A compiled character map: a double-array trie whose leaves point to replacement strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._jumps = (self._units >> 10) << ((self._units & 0x200) >> 6)
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Replace leftmost-longest matches and return the output bytes and their source offsets."""
        is_lead_byte = (texts.data & 0xC0) != 0x80
        origins = np.maximum.accumulate(
            np.arange(len(is_lead_byte), dtype=np.int32) * is_lead_byte
        )
        if not len(self._units):
            return texts.data, origins
        starts, sizes, values = self._longest_matches(
            texts, np.flatnonzero(is_lead_byte)
        )
        replacement_sizes = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )
        repeats = np.ones(len(is_lead_byte), np.int64)
        repeats[concat_ranges(starts, sizes)] = 0
        repeats[starts] = replacement_sizes
        data = np.repeat(texts.data, repeats)
        positions = concat_ranges(sizes_to_offsets(repeats)[starts], replacement_sizes)
        data[positions] = self._replacements[concat_ranges(values, replacement_sizes)]
        return data, np.repeat(origins, repeats)

    def _longest_matches(self, texts: Texts, starts: np.ndarray) -> np.ndarray:
        """Find the longest non-overlapping matches, traversing the trie from all ``starts`` at once.

        Returns three rows: match starts, match sizes and replacement offsets.
        """
        limits = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        sizes = np.zeros_like(starts)
        values = np.zeros_like(starts)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(active):
            byte = texts.data[starts[active] + depth]
            nodes, depth = nodes ^ byte, depth + 1
            has_transition = (self._units[nodes] & 0x800000FF) == byte
            active = active[has_transition]
            nodes = nodes[has_transition]
            has_leaf = (self._units[nodes] & 0x100) != 0
            nodes = nodes ^ self._jumps[nodes]
            sizes[active[has_leaf]] = depth
            values[active[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
            has_next_byte = starts[active] + depth < limits[active]
            active = active[has_next_byte]
            nodes = nodes[has_next_byte]

        matches = np.stack([starts, sizes, values])[:, sizes > 0]
        starts, ends = matches[0], matches[0] + matches[1]
        is_selected = np.ones(len(starts), bool)
        for i in np.flatnonzero(ends[:-1] > starts[1:]):
            if is_selected[i]:
                is_selected[i + 1 : np.searchsorted(starts, ends[i])] = False
        return matches[:, is_selected]


@dataclass(frozen=True)
class Normalizer:
    """A model's character map and whitespace options. Spaces are left unescaped."""

    character_map: CharacterMap
    add_leading_space: bool
    squeeze_spaces: bool

    def normalize(self, texts: Texts) -> AlignedTexts:
        """Normalise valid UTF-8 ``texts``. Offsets are relative to the start of the first text."""
        data, origins = self.character_map.apply(texts)
        starts, ends = texts.bounds[:-1], texts.bounds[1:]
        if self.squeeze_spaces:
            follows_space = np.append(True, data == _SPACE)
            follows_space[np.searchsorted(origins, starts)] = True
            keep_mask = ~(follows_space[:-1] & (data == _SPACE))
            data = data[keep_mask]
            origins = origins[keep_mask]
        data, origins = _unescape_spaces(data, origins)
        if self.squeeze_spaces:
            data, origins, starts, ends = _strip_trailing_spaces(
                data, origins, texts.bounds
            )

        bounds = np.searchsorted(origins, texts.bounds.astype(origins.dtype))
        if self.add_leading_space:
            is_nonempty = starts < ends
            data = np.insert(data, bounds[:-1][is_nonempty], _SPACE)
            origins = np.insert(origins, bounds[:-1][is_nonempty], starts[is_nonempty])
            bounds = bounds + sizes_to_offsets(is_nonempty)
        return AlignedTexts(Texts(data, bounds), origins, ends)


def _unescape_spaces(
    data: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace ``SPACE_MARK`` with a space, since the model does not distinguish between them."""
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    starts = np.flatnonzero(data[:-2] == first_byte)
    starts = starts[
        (data[starts + 1] == second_byte) & (data[starts + 2] == third_byte)
    ]
    if not len(starts):
        return data, origins
    data = data.copy()
    continuation_indices = np.concatenate([starts + 1, starts + 2])
    data[starts] = _SPACE
    return np.delete(data, continuation_indices), np.delete(
        origins, continuation_indices
    )


def _strip_trailing_spaces(
    data: np.ndarray, origins: np.ndarray, source_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strip trailing spaces from each text.

    Returns the remaining bytes, their source offsets, and each stripped text's start and end
    offsets in the source.
    """
    bounds = np.searchsorted(origins, source_bounds)
    nonspace_ends = np.append(0, np.flatnonzero(data != _SPACE) + 1)
    trimmed_ends = np.maximum(
        nonspace_ends[np.searchsorted(nonspace_ends, bounds[1:], "right") - 1],
        bounds[:-1],
    )
    source_offsets = np.append(origins, source_bounds[-1])
    starts, ends = np.minimum(
        source_offsets[[bounds[:-1], trimmed_ends]], source_bounds[1:]
    )
    trailing_indices = concat_ranges(trimmed_ends, bounds[1:] - trimmed_ends)
    return (
        np.delete(data, trailing_indices),
        np.delete(origins, trailing_indices),
        starts,
        ends,
    )
