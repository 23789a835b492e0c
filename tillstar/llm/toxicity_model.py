"""The toxicity classifier: a recurrent network over overlapping windows of words.

Each word has two inputs: the whole word, and its character n-grams, which generalize to inflected
and obfuscated spellings. Each input combines a learned embedding with the toxicity log-odds
(``evidence``) of the word or its n-grams in the training documents. A text's score is the maximum
over its windows. Labels are per document, so each training pass selects every document's
highest-scoring window and trains on those (multiple-instance learning).
"""

from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    Texts,
    sizes_to_offsets,
    sliding_uint64,
    split_lowercase_words,
    slice_by_size,
    concat_ranges,
    splitmix64,
    slice_by_text_bytes,
)
from tillstar.llm.recurrent import Adam, Weights, forward, init_weights, sigmoid

WINDOW_WORDS, WINDOW_STRIDE = 128, 112
_NGRAM_BYTES = (4, 6, 8)
_SLOT_BITS = 22
_EMBEDDINGS = 1 << 16
_EMBEDDING_SIZE = 4
_HIDDEN = 8
# Max log-odds, mean log-odds and mean embedding.
_INPUT_SIZE = 2 + _EMBEDDING_SIZE
_PORTION_BYTES = 1 << 20
_FEATURES_AT_ONCE = 1 << 16
_WINDOWS_AT_ONCE = 192
_PASSES = 3
_STEPS_PER_PASS = 60
_BATCH = 24
_RATE = 0.02
_WORD_DROPOUT, _HARD_EXAMPLE_BIAS = 0.3, 3
# Fraction of toxic labels assumed to be noise unrelated to the text.
_LABEL_NOISE_RATE = 0.05


class Reading(NamedTuple):
    """Texts tokenized into windows of word ids, with hashed features for each distinct word.

    A word's first feature is the whole word and the rest are its n-grams. The last word id has no
    features and is used to pad short windows.
    """

    windows: np.ndarray
    window_bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Tokenize ``texts`` in full; a null or empty text becomes a single window of padding."""
        words, bounds = split_lowercase_words(texts)
        words = pc.ascii_trim(words, punctuation).dictionary_encode()
        max_starts = np.maximum(np.diff(bounds) - WINDOW_WORDS, 0)
        counts = 1 - (-max_starts // WINDOW_STRIDE)
        text_ids = np.repeat(np.arange(len(counts)), counts)
        starts = bounds[text_ids] + np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, max_starts[text_ids]
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= bounds[text_ids + 1, None]] = len(words)
        word_ids = np.append(words.indices.to_numpy(), np.int32(len(words.dictionary)))
        return cls(
            word_ids[positions],
            sizes_to_offsets(counts),
            *_word_features(words.dictionary)
        )

    def features_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated features of ``word_ids`` and the feature count per word."""
        starts = self.feature_bounds[word_ids]
        sizes = self.feature_bounds.take(word_ids + 1, mode="clip") - starts
        return self.features[concat_ranges(starts, sizes)], sizes

    def document_counts(self) -> np.ndarray:
        """Return the document frequency of each hash bucket."""
        counts = np.zeros(1 << _SLOT_BITS, np.float32)
        for windows in np.split(self.windows, self.window_bounds[1:-1]):
            # With fancy indexing, += increments a bucket only once even if its index repeats.
            counts[_hash_buckets(self.features_of(np.unique(windows))[0])] += 1
        return counts

    def worst_scores(self, scores: np.ndarray) -> np.ndarray:
        """Return the maximum window score for each text."""
        return np.maximum.reduceat(scores, self.window_bounds[:-1])

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return each text's highest-scoring window, sorted by descending score."""
        counts = np.diff(self.window_bounds)
        order = np.lexsort((-scores, np.repeat(np.arange(len(counts)), counts)))
        top_indices = order[self.window_bounds[:-1]]
        return self.windows[
            top_indices[np.argsort(-scores[top_indices], kind="stable")]
        ]


def _hash_buckets(features: np.ndarray) -> np.ndarray:
    """Map each feature to two buckets, so one hash collision with a toxic feature is harmless."""
    return np.stack([features & ((1 << _SLOT_BITS) - 1), features >> (32 - _SLOT_BITS)])


def _word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    features = [np.empty(0, np.uint32)]
    sizes = [np.empty(0, np.int64)]
    padded_words = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    for chunk in slice_by_text_bytes(padded_words, _FEATURES_AT_ONCE):
        data, bounds = Texts.of(padded_words[chunk])
        lengths = np.diff(bounds)
        num_positions = np.maximum(lengths - min(_NGRAM_BYTES) + 1, 1)
        offsets = concat_ranges(0, num_positions)
        remaining = np.repeat(lengths, num_positions) - offsets
        packed_bytes = sliding_uint64(data)[
            np.repeat(bounds[:-1], num_positions) + offsets
        ]
        # Shift out the bytes past the end of the n-gram or the word.
        shifts = [
            (64 - 8 * np.minimum(remaining, size)).astype(np.uint64)
            for size in _NGRAM_BYTES
        ]
        ngram_hashes = splitmix64(
            np.column_stack([packed_bytes << shift for shift in shifts])
        )
        word_starts = sizes_to_offsets(num_positions)[:-1]
        word_hashes = np.add.reduceat(
            ngram_hashes[:, -1] * (2 * offsets + 3).astype(np.uint64), word_starts
        )
        hashes = np.insert(
            ngram_hashes.ravel(),
            word_starts * len(_NGRAM_BYTES),
            splitmix64(word_hashes),
        )
        features.append(hashes.astype(np.uint32))
        sizes.append(1 + num_positions * len(_NGRAM_BYTES))
    return np.concatenate(features), sizes_to_offsets(np.concatenate(sizes))


@dataclass
class ToxicityModel:
    """Log-odds per hash bucket, feature embeddings, network weights and calibration parameters.

    About 9 MB, regardless of the training data.
    """

    evidence: np.ndarray
    embeddings: np.ndarray
    weights: Weights
    slope: float = 1.0
    shift: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, taking the maximum over its windows."""
        max_logits = [np.empty(0)]
        for chunk in slice_by_text_bytes(texts, _PORTION_BYTES):
            reading = Reading.of(texts[chunk])
            max_logits.append(reading.worst_scores(self.logits(reading)))
        return sigmoid(self.slope * np.concatenate(max_logits) + self.shift)

    def logits(self, reading: Reading) -> np.ndarray:
        """Return the network's logit for every window."""
        inputs = self.word_inputs(reading, np.arange(len(reading.feature_bounds)))
        starts = range(0, len(reading.windows), _WINDOWS_AT_ONCE)
        batches = (
            reading.windows[start : start + _WINDOWS_AT_ONCE].T for start in starts
        )
        return np.concatenate(
            [forward(self.weights, inputs.take(b, axis=0))[0] for b in batches]
        )

    def word_inputs(self, reading: Reading, word_ids: np.ndarray) -> np.ndarray:
        """Return word-level and n-gram log-odds and embeddings; ``word_ids`` must be ascending."""
        inputs = np.zeros((len(word_ids), 2, _INPUT_SIZE), np.float32)
        non_pad_ids = word_ids[word_ids < len(reading.feature_bounds) - 1]
        bounds = reading.feature_bounds
        for chunk in slice_by_size(
            bounds[non_pad_ids + 1] - bounds[non_pad_ids], _FEATURES_AT_ONCE
        ):
            features, sizes = reading.features_of(non_pad_ids[chunk])
            segment_starts = (sizes_to_offsets(sizes)[:-1, None] + [0, 1]).ravel()
            log_odds = (
                self.evidence.take(_hash_buckets(features))
                .astype(np.float32)
                .min(axis=0)
            )
            vectors = self.embeddings.take(features & (_EMBEDDINGS - 1), axis=1)
            sums = np.add.reduceat(
                np.vstack([log_odds, vectors]), segment_starts, axis=1
            )
            pooled = np.vstack([np.maximum.reduceat(log_odds, segment_starts), sums])
            inputs[chunk] = pooled.T.reshape(len(sizes), 2, -1)
            inputs[chunk, 1, 1:] /= sizes[:, None] - 1
        return inputs.reshape(len(word_ids), -1)

    def move_embeddings(
        self, reading: Reading, word_ids: np.ndarray, updates: np.ndarray
    ) -> None:
        """Propagate input ``updates`` for ``word_ids`` to their feature embeddings, in place."""
        features, sizes = reading.features_of(word_ids)
        is_ngram = np.minimum(concat_ranges(0, sizes), 1)
        word_indices = np.repeat(np.arange(len(word_ids)), sizes)
        deltas = updates.reshape(len(word_ids), 2, -1)[
            word_indices, is_ngram, -_EMBEDDING_SIZE:
        ]
        deltas /= np.where(is_ngram, sizes[word_indices] - 1, 1)[:, None]
        for row, delta in zip(self.embeddings, deltas.T):
            np.add.at(row, features & (_EMBEDDINGS - 1), delta)


def fit_model(
    clean_texts: pa.Array, toxic_texts: pa.Array, toxic_rate: float
) -> ToxicityModel:
    """Train on examples of both classes and calibrate to the corpus's base rate, ``toxic_rate``.

    If either class is empty, return a constant model that predicts ``toxic_rate``.
    """
    rng = np.random.default_rng(0)
    weights = init_weights(2 * _INPUT_SIZE, _HIDDEN, rng)
    embeddings = np.zeros((_EMBEDDING_SIZE, _EMBEDDINGS), np.float32)
    if not len(clean_texts) or not len(toxic_texts):
        prior_odds = (toxic_rate + 1e-9) / (1 - toxic_rate + 1e-9)
        zero_log_odds = np.zeros(1 << _SLOT_BITS, np.float16)
        return ToxicityModel(zero_log_odds, embeddings, weights, 0, np.log(prior_odds))

    datasets = [Reading.of(clean_texts), Reading.of(toxic_texts)]
    class_ratio = len(toxic_texts) / len(clean_texts)
    counts = [dataset.document_counts() for dataset in datasets]
    *loo_log_odds, log_odds = (
        _feature_scores(*counts, class_ratio, held_out_label)
        for held_out_label in (0, 1, None)
    )
    del counts
    # Train on leave-one-out log-odds, or target leakage would make the network overweight them.
    loo_models = [ToxicityModel(table, embeddings, weights) for table in loo_log_odds]
    optimizer = Adam(weights)
    scores = list(map(_baseline_scores, loo_models, datasets))
    for epoch in range(_PASSES):
        top_windows = list(map(Reading.worst_windows, datasets, scores))
        for _ in range(_STEPS_PER_PASS):
            clean_grads, toxic_grads = (
                _train_step(
                    loo_models[label], datasets[label], top_windows[label], label, rng
                )
                for label in (0, 1)
            )
            gradients = {
                name: clean_grads[name] + toxic_grads[name] for name in weights
            }
            optimizer.step(gradients, _RATE * (1 - epoch / _PASSES))
        scores = list(map(ToxicityModel.logits, loo_models, datasets))
    slope, intercept = _calibrate(
        *map(Reading.worst_scores, datasets, scores), toxic_rate
    )
    return ToxicityModel(log_odds, embeddings, weights, slope, intercept)


def _calibrate(
    clean_logits: np.ndarray, toxic_logits: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Fit the slope and intercept that calibrate logits to the corpus base rate (Platt scaling)."""
    class_sizes = np.array([len(clean_logits), len(toxic_logits)])
    inputs = np.column_stack(
        [np.concatenate([clean_logits, toxic_logits]), np.ones(class_sizes.sum())]
    )
    sample_weights = np.repeat([1 - toxic_rate, toxic_rate] / class_sizes, class_sizes)
    labels = np.repeat([0, 1], class_sizes)
    coefs = np.zeros(2)
    # Weak L2 regularization keeps the coefficients finite when the classes are perfectly separable.
    penalty = np.diag([0.1, 0.001]) / class_sizes.sum()
    for _ in range(25):
        probs = sigmoid(inputs @ coefs)
        # Use soft targets so that a toxic label on a clean-looking text does not flatten the curve.
        targets = (
            labels * probs / (probs + _LABEL_NOISE_RATE * toxic_rate * (1 - probs))
        )
        hessian = (inputs.T * sample_weights * probs * (1 - probs)) @ inputs + penalty
        gradient = inputs.T @ (sample_weights * (probs - targets)) + penalty @ coefs
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs


def _feature_scores(
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    class_ratio: float,
    held_out_label: int | None,
) -> np.ndarray:
    """Return the smoothed log ratio of observed to expected toxic counts, floored at zero.

    Expected counts are derived from the clean texts. If ``held_out_label`` is set, one text of that
    class is subtracted from each feature's count (leave-one-out).
    """
    log_odds = np.zeros(len(toxic_counts), np.float16)
    seen = np.flatnonzero(toxic_counts)
    expected = (
        np.maximum(clean_counts[seen] - (held_out_label == 0), 0) + 1
    ) * class_ratio
    log_odds[seen] = np.log(
        np.maximum((toxic_counts[seen] - (held_out_label == 1) + 1) / (expected + 1), 1)
    )
    return log_odds


def _baseline_scores(model: ToxicityModel, reading: Reading) -> np.ndarray:
    """Return a heuristic toxicity score per window, for use before the network is trained."""
    inputs = model.word_inputs(reading, np.arange(len(reading.feature_bounds)))
    return np.exp(inputs.max(axis=1))[reading.windows].sum(axis=1)


def _train_step(
    model: ToxicityModel,
    reading: Reading,
    windows: np.ndarray,
    label: int,
    rng: np.random.Generator,
) -> Weights:
    """Update the embeddings to reduce a batch's log loss, and return the weight gradients."""
    # Oversample hard negatives, since few clean texts resemble toxic ones.
    ranks = len(windows) * rng.random(_BATCH) ** (1 if label else _HARD_EXAMPLE_BIAS)
    word_ids, inverse = np.unique(windows[ranks.astype(int)].T, return_inverse=True)
    # Word dropout: simulate out-of-vocabulary spellings, which match only some of the n-grams.
    mask = np.ones((len(word_ids), 2 * _INPUT_SIZE), np.float32)
    is_dropped = rng.random(len(word_ids)) < _WORD_DROPOUT
    mask[is_dropped, :_INPUT_SIZE] = 0
    mask[is_dropped, _INPUT_SIZE + 1 :] = rng.uniform(0.3, 1, (is_dropped.sum(), 1))
    logits, backward = forward(
        model.weights, (mask * model.word_inputs(reading, word_ids))[inverse]
    )
    gradients, d_windows = backward((sigmoid(logits) - label) / _BATCH)
    d_inputs = [
        np.bincount(inverse.ravel(), d.ravel()) for d in d_windows.transpose(2, 0, 1)
    ]
    model.move_embeddings(reading, word_ids, -_RATE * mask * np.float32(d_inputs).T)
    return gradients
