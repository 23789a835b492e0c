"""Test tokenization and packing against the ``tokenizers`` library and a naive bin packer."""

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    create_dataframe,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import word_cache
from tillstar.llm.arrays import Texts
from tillstar.llm.best_fit import best_fit_decreasing
from tillstar.llm.byte_bpe import ByteLevelEncoder
from tillstar.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces

pytestmark = pytest.mark.usefixtures("few_rows")
_FRAGMENTS = [*"   \n\t\r\x1c\x85\xa0 　'.1é漢<\0", "'s", "the", "<|endoftext|>"]
_TEXTS = st.one_of(
    st.text(),
    st.text(st.characters(max_codepoint=0x24F)),
    st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join),
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return ByteLevelEncoder(tokenizer_file.read_text("utf-8"))


def _naive_best_fit_decreasing(lengths, capacity):
    """Run best-fit decreasing one item at a time and return the sorted bin loads."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(_TEXTS, max_size=5))
def test_token_ids_match_reference(encoder, library, texts):
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(library, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 500)
    for text in (generate_text(seed, 400) for seed in range(4)):
        assert encoder.encode(Texts.of(pa.array([text])))[0].tolist() == library(text)
        assert len(encoder._cache.known) <= 500


def test_falls_back_to_library_when_merges_are_not_in_id_order(tokenizer_file, encoder):
    config = json.loads(tokenizer_file.read_text("utf-8"))
    config["model"]["merges"].reverse()
    config_json = json.dumps(config)
    text = generate_text(0, 200)
    ids = ByteLevelEncoder(config_json).encode(Texts.of(pa.array([text])))[0]
    assert ids.tolist() == Tokenizer.from_str(config_json).encode(text).ids
    assert encoder._ranks


def test_rejects_tokenizer_that_modifies_text(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder((tokenizer_dir / "word_bpe_49k.json").read_text("utf-8"))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_packing_plan_matches_naive_best_fit(lengths):
    bin_loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), 16):
        for i in range(step.end_item - step.first_item):
            bin_offset, slot = divmod(i, step.per_bin)
            assert (
                bin_loads[step.first_bin + bin_offset]
                == step.filled + slot * step.length
            )
            bin_loads[step.first_bin + bin_offset] += step.length
    assert sorted(bin_loads.values()) == _naive_best_fit_decreasing(lengths, 16)


def test_packing_plan_stays_small_for_trillions_of_items():
    counts = {length: 10**12 // length for length in range(1, 2049)}
    assert len(list(best_fit_decreasing(counts, 2048))) < 20_000


def test_chunks_and_packs_edge_case_rows_without_gaps(
    odd_docs, odd_rows, tokenizer_file, library
):
    chunks_df = tokenize_and_chunk(with_conflicting_columns(odd_docs), tokenizer_file)
    packed = pack_pieces(chunks_df).collect()
    expected = []
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*library(text), 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    assert to_multiset(row[:5] for row in packed) == to_multiset(expected)

    seq_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert sorted(seq_lengths.values()) == _naive_best_fit_decreasing(
        [row.length for row in packed], 2048
    )


def test_documents_are_recoverable_from_sequence_offsets(
    spark, tokenizer_file, library
):
    texts = [generate_text(seed, seed % 12) for seed in range(90)]
    chunks_df = tokenize_and_chunk(
        create_documents(spark, texts), tokenizer_file, capacity=64
    )
    actual = {}
    for row in assemble_sequences(pack_pieces(chunks_df, capacity=64)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (chunk.tolist() for chunk in chunks)))
    assert actual == {doc_id: [*library(text), 0] for doc_id, text in enumerate(texts)}


def test_duplicate_chunks_with_conflicting_columns_get_distinct_positions(spark):
    chunks_df = create_dataframe(
        spark, [(1, 0, 5)] * 7, "doc_id long, piece int, length long"
    )
    packed = pack_pieces(with_conflicting_columns(chunks_df), capacity=16).collect()
    assert sorted((row.sequence_id, row.offset) for row in packed) == [
        (i // 3, i % 3 * 5) for i in range(7)
    ]


def test_empty_input_returns_no_rows(odd_docs, tokenizer_file):
    assert (
        pack_pieces(tokenize_and_chunk(odd_docs.limit(0), tokenizer_file)).collect()
        == []
    )
