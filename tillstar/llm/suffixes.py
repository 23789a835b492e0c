"""A sparse suffix array that finds every duplicate substring of a given length.

Each substring of ``length`` bytes is anchored at its minimizer: the 12-byte window with the lowest
hash. The anchor depends only on the substring, so all occurrences have it at the same offset, and
sorting the suffixes that start at anchors groups them together. Adjacent substrings usually share
an anchor, so for 50 bytes only one suffix in twenty is shuffled, along with its context: the span
of text covered by the substrings anchored there.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm.arrays import (
    Texts,
    sizes_to_offsets,
    sliding_uint64,
    slice_by_size,
    concat_ranges,
    find_run_bounds,
    splitmix64,
)
from tillstar.llm.multikey_sort import multikey_sort

ANCHOR_BYTES = 12
# A suffix's location, and the number of context bytes before its anchor and from the anchor onward.
_LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i8"),
        ("anchor", "i4"),
        ("before", "u1"),
        ("after", "u1"),
    ]
)
_PORTION_BYTES = 6 << 20
_PORTION_SUFFIXES = 350_000
# Positions or suffixes per chunk in byte-level operations, sized to fit the CPU cache.
_STEP = 1 << 14
# Mask for the low bits of a hash, which store its position.
_POSITION_BITS = np.uint64(0xFFFF)
_HASH_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class Suffixes(NamedTuple):
    """A batch of suffix locations (``places``) and their context bytes (``stretches``).

    The last ``length`` columns start at the anchor. Bytes outside a suffix's context are zero.
    """

    places: np.ndarray
    stretches: np.ndarray
    length: int

    def hashes(self) -> np.ndarray:
        """Return a deterministic hash of each suffix's location."""
        doc_hashes = splitmix64(self.places["doc_id"] ^ self.places["variant"])
        return splitmix64(doc_hashes + self.places["anchor"].astype(np.uint64))

    def sort_keys(self) -> np.ndarray:
        """Return each suffix's leading bytes, followed by its hash as a tiebreaker."""
        tiebreaker = self.hashes().astype(">u8").view(np.uint8).reshape(-1, 8)
        keys = np.hstack([self.stretches[:, -self.length :], tiebreaker])
        return keys.view(f"S{keys.shape[1]}").ravel()

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the suffixes at the given row indices."""
        return Suffixes(
            self.places.take(indices), self.stretches.take(indices, axis=0), self.length
        )

    def buckets(self, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted ``splitters`` below its sort key."""
        bucket_ids = np.empty(len(self.places), np.int32)
        for chunk in _steps(len(bucket_ids)):
            keys = Suffixes(
                self.places[chunk], self.stretches[chunk], self.length
            ).sort_keys()
            bucket_ids[chunk] = np.searchsorted(splitters, keys)
        return bucket_ids

    def compress(
        self, indices: np.ndarray, bounds: np.ndarray
    ) -> tuple[list[bytes], list[bytes]]:
        """Compress the locations and contexts of each run of ``indices`` between ``bounds``."""
        compress = zstandard.ZstdCompressor(level=3).compress
        location_blobs = []
        text_blobs = []
        for runs in slice_by_size(np.diff(bounds), _STEP):
            offsets = bounds[runs.start : runs.stop + 1]
            chunk, offsets = (
                self.take(indices[offsets[0] : offsets[-1]]),
                offsets - offsets[0],
            )
            text = chunk.stretches[_build_context_mask(chunk.places, self.length)]
            text_offsets = sizes_to_offsets(
                chunk.places["before"].astype(int) + chunk.places["after"]
            )[offsets]
            text_blobs += [
                compress(text[a:b]) for a, b in zip(text_offsets, text_offsets[1:])
            ]
            # Transpose to group the nearly constant high-order bytes, which compresses better.
            planes = chunk.places.view(np.uint8).reshape(-1, _LOCATION_DTYPE.itemsize).T
            location_blobs += [
                compress(planes[:, a:b].tobytes()) for a, b in zip(offsets, offsets[1:])
            ]
        return location_blobs, text_blobs

    @classmethod
    def decompress(
        cls, places: list[bytes], texts: list[bytes], length: int
    ) -> "Suffixes":
        """Decompress several runs into a single batch of suffixes."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [np.frombuffer(decompress(run), np.uint8) for run in places]
        planes = [run.reshape(_LOCATION_DTYPE.itemsize, -1) for run in planes]
        locations = np.frombuffer(np.hstack(planes).T.tobytes(), _LOCATION_DTYPE)
        contexts = np.zeros((len(locations), 2 * length - ANCHOR_BYTES), np.uint8)
        bounds = sizes_to_offsets([run.shape[1] for run in planes])
        for runs in slice_by_size(np.diff(bounds), _STEP):
            chunk = slice(bounds[runs.start], bounds[runs.stop])
            text = np.frombuffer(b"".join(map(decompress, texts[runs])), np.uint8)
            contexts[chunk][_build_context_mask(locations[chunk], length)] = text
        return cls(locations, contexts, length)


def _steps(count: int) -> Iterator[slice]:
    return (slice(start, start + _STEP) for start in range(0, count, _STEP))


def generate_anchored_suffixes(docs: pa.RecordBatch, length: int) -> Iterator[Suffixes]:
    """Yield bounded batches of suffixes from rows of ``doc_id``, ``variant`` and ``text``."""
    texts = Texts.of(docs["text"])
    max_before = length - ANCHOR_BYTES
    for start in range(0, len(texts.data) - length + 1, _PORTION_BYTES):
        data = texts.data[start : start + _PORTION_BYTES + length - 1]
        anchor_by_pos = _find_anchors(
            Texts(data, np.clip(texts.bounds - start, 0, len(data))), length
        )
        run_bounds = find_run_bounds(anchor_by_pos)
        windows = sliding_window_view(np.pad(data, max_before), max_before + length)
        for first_run in range(0, len(run_bounds) - 1, _PORTION_SUFFIXES):
            batch_bounds = run_bounds[first_run : first_run + _PORTION_SUFFIXES + 1]
            has_anchor = anchor_by_pos[batch_bounds[:-1]] >= 0
            first_starts = batch_bounds[:-1][has_anchor]
            last_starts = batch_bounds[1:][has_anchor] - 1
            anchors = anchor_by_pos[first_starts].astype(np.int64)
            doc_indices = np.searchsorted(texts.bounds, start + anchors, "right") - 1
            locations = np.empty(len(anchors), _LOCATION_DTYPE)
            locations["doc_id"] = docs["doc_id"].to_numpy()[doc_indices]
            locations["variant"] = docs["variant"].to_numpy()[doc_indices]
            locations["anchor"] = start + anchors - texts.bounds[doc_indices]
            locations["before"] = anchors - first_starts
            locations["after"] = last_starts + length - anchors
            contexts = windows[anchors]
            for chunk in _steps(len(locations)):
                contexts[chunk] *= _build_context_mask(locations[chunk], length)
            yield Suffixes(locations, contexts, length)


def _find_anchors(texts: Texts, length: int) -> np.ndarray:
    """Return the anchor of the substring starting at each position; -1 if it overruns its text."""
    words = sliding_uint64(texts.data)
    num_candidates = length - ANCHOR_BYTES + 1
    anchors = np.empty(len(words), np.int32)
    positions = np.arange(_STEP + num_candidates, dtype=np.uint64)
    for start in range(0, len(words) - length + 1, _STEP):
        chunk = words[start : start + _STEP + num_candidates + 3].copy()
        hashes = chunk[:-4] * _HASH_FACTORS[0] + chunk[4:] * _HASH_FACTORS[1]
        minima = (hashes & ~_POSITION_BITS) | positions[: len(hashes)]
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors[start : start + len(minima)] = (minima & _POSITION_BITS) + np.uint64(
            start
        )
    tail_sizes = np.minimum(np.diff(texts.bounds), length - 1)
    anchors[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = -1
    return anchors


def _build_context_mask(places: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the columns within each suffix's context."""
    columns = np.arange(ANCHOR_BYTES - length, length)
    sizes = np.arange(length + 1)[:, None]
    mask = (columns >= -sizes).take(places["before"], axis=0)
    mask &= (columns < sizes).take(places["after"], axis=0)
    return mask


def find_duplicate_spans(
    bucket: Suffixes, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and yield the spans that also occur in a document with a smaller id.

    ``splitters`` are the bucket's boundary keys. A substring that may have duplicates across a
    boundary cannot be resolved here; its span is also yielded, with its bytes in ``undecided``.
    """
    bucket, duplicates = _sort_and_deduplicate(bucket)
    yield _build_span_batch(duplicates, duplicates["before"], duplicates["after"])

    locations, contexts, length = bucket
    max_before = length - ANCHOR_BYTES
    prefixes = contexts[:, max_before:]
    lcp = np.pad(_common_prefix_length(prefixes[:-1], prefixes[1:]), 1)
    splitter_lcp = np.zeros(len(locations), np.int64)
    for splitter in splitters.view(np.uint8).reshape(-1, splitters.itemsize):
        splitter_lcp = np.maximum(
            splitter_lcp, _common_prefix_length(prefixes, splitter[:length])
        )
    max_after = np.minimum(
        np.maximum.reduce([lcp[:-1], lcp[1:], splitter_lcp]), locations["after"]
    )
    min_after = length - locations["before"]

    # Different contexts may still share substrings. Those that match for ``after`` bytes from the
    # anchor form one longest common prefix (LCP) interval and can differ only before the anchor.
    span_before, span_after = np.zeros((2, len(locations)), np.uint8)
    for after in range(ANCHOR_BYTES, length + 1):
        rows = np.flatnonzero((min_after <= after) & (after <= max_after))
        before = length - after
        substrings = contexts[rows, max_before - before : max_before + after]
        interval_ids = np.searchsorted(
            np.flatnonzero(lcp < after), rows, "right"
        ).astype(">u4")
        order, run_bounds = multikey_sort(
            interval_ids.view(np.uint8).reshape(-1, 4), substrings[:, :before]
        )
        is_duplicate = np.empty(len(rows), bool)
        is_duplicate[order] = _is_after_first_document(
            locations["doc_id"][rows[order]], run_bounds
        )
        span_before[rows[is_duplicate]] = np.maximum(
            span_before[rows[is_duplicate]], before
        )
        span_after[rows[is_duplicate]] = after
        is_undecided = ~is_duplicate & (splitter_lcp[rows] >= after)
        if is_undecided.any():
            yield _build_span_batch(
                locations[rows[is_undecided]], before, after, substrings[is_undecided]
            )
    has_span = span_after > 0
    yield _build_span_batch(
        locations[has_span], span_before[has_span], span_after[has_span]
    )


def _sort_and_deduplicate(bucket: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Sort a bucket and drop suffixes whose entire context duplicates an earlier document's.

    Return the remaining suffixes and the locations of the dropped ones.
    """
    locations, contexts, length = bucket
    sizes = np.column_stack([locations["after"], locations["before"]])
    order, run_bounds = multikey_sort(
        contexts[:, -length:], contexts[:, :-length], sizes
    )
    is_duplicate = _is_after_first_document(locations["doc_id"][order], run_bounds)
    return bucket.take(order[~is_duplicate]), locations.take(order[is_duplicate])


def _is_after_first_document(doc_ids: np.ndarray, run_bounds: np.ndarray) -> np.ndarray:
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_bounds[:-1]), np.diff(run_bounds)
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def _build_span_batch(
    places: np.ndarray,
    before: np.ndarray | int,
    after: np.ndarray | int,
    undecided: np.ndarray | None = None,
) -> pa.RecordBatch:
    substrings = (
        [None] * len(places)
        if undecided is None
        else [row.tobytes() for row in undecided]
    )
    return pa.record_batch(
        {
            "doc_id": places["doc_id"].copy(),
            "variant": places["variant"].copy(),
            "start": places["anchor"] - before,
            "end": places["anchor"] + after,
            "undecided": pa.array(substrings, pa.binary()),
        }
    )
