"""Test the recurrent network's gradients and held-out accuracy. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_dataframe,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import toxicity
from tillstar.llm.recurrent import forward, init_weights
from tillstar.llm.toxicity import score_toxicity, train_toxicity_model
from tillstar.llm.toxicity_model import WINDOW_STRIDE, WINDOW_WORDS, Reading

pytestmark = pytest.mark.usefixtures("few_rows")
INSULTS = ("grobwit", "snarfhead", "zonkface")
LABEL_SCHEMA = "doc_id long, toxic int"


def _generate_text(seed, insults=INSULTS):
    """Generate a text, inserting insults when ``seed`` is a multiple of four."""
    rng = random.Random(seed)
    words = generate_text(seed, 30 + seed % 90).split()
    for _ in range(3 * (seed % 4 == 0)):
        words.insert(rng.randint(0, len(words)), rng.choice(insults))
    return " ".join(words)


def _create_labels(spark, count):
    return create_dataframe(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        create_documents(spark, map(_generate_text, range(400))),
        _create_labels(spark, 400),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: np.float64(1) * value for name, value in init_weights(3, 4, rng).items()
    }
    windows = rng.standard_normal((5, 2, 3))
    d_logits = rng.standard_normal(2)
    gradients, d_windows = forward(weights, windows)[1](d_logits)
    pairs = [(weights[name], gradients[name]) for name in weights]
    for values, gradient in [*pairs, (windows, d_windows)]:
        base_logits = forward(weights, windows)[0]
        step = 1e-7 * rng.standard_normal(values.shape)
        values += step
        finite_difference = (forward(weights, windows)[0] - base_logits) @ d_logits
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize("count", [2, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_overlapping_windows_cover_all_adjacent_word_pairs(count):
    windows = Reading.of(pa.array([" ".join(map(str, range(count)))])).windows.tolist()
    pairs = {pair for window in windows for pair in zip(window, window[1:])}
    assert WINDOW_STRIDE < WINDOW_WORDS and pairs >= {
        (i, i + 1) for i in range(count - 1)
    }


@pytest.mark.parametrize("insults", [INSULTS, ("GROBWITS!", "snarfheaded", "z0nkface")])
def test_model_generalizes_to_unseen_texts_and_spellings(spark, model, insults):
    docs_df = create_documents(
        spark, (_generate_text(seed, insults) for seed in range(1000, 1200))
    )
    rows = score_toxicity(docs_df, model).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in rows) >= 0.97 * len(
        rows
    )


def test_detects_insults_at_end_of_long_text(model):
    clean_text = " ".join([_generate_text(1)] * 20_000)
    scores = model.score(pa.array([clean_text, " ".join([clean_text, *INSULTS])]))
    assert scores[0] < 0.3 < scores[1]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows, model):
    rows = score_toxicity(with_conflicting_columns(odd_docs), model).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        expected_score = model.score(pa.array([row.text or ""]))[0]
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            expected_score, abs=1e-5
        )
        assert (row.predicted, row.input) == (row.score >= 0.3, "theirs")


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_model", lambda *args: args)
    texts = list(map(_generate_text, range(200)))
    docs_df = create_documents(spark, texts)
    labels_df = _create_labels(spark, 900)
    clean_texts, toxic_texts, toxic_fraction = train_toxicity_model(
        docs_df, labels_df, max_examples=20, max_bytes=6000
    )
    assert toxic_fraction == 0.25
    for class_sample in (clean_texts.to_pylist(), toxic_texts.to_pylist()):
        assert (
            0 < len(class_sample) <= 20 and len("".join(class_sample).encode()) <= 6000
        )
        assert set(class_sample) <= set(texts)


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (2, None), (None, 1), (3, 7), (99, 1)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    spark, odd_docs, labels
):
    model = train_toxicity_model(
        odd_docs, create_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert {row.predicted for row in score_toxicity(odd_docs, model).collect()} == {0}
    assert score_toxicity(odd_docs.limit(0), model).collect() == []


def test_training_handles_null_and_blank_texts(spark, odd_docs):
    model = train_toxicity_model(
        odd_docs,
        create_dataframe(spark, [(2, 1), (3, 0), (4, 0), (4, 1)], LABEL_SCHEMA),
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(odd_docs, model).collect())
