"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    to_multiset,
    find_connected_components,
    create_dataframe,
    create_documents,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm import simhash
from tillstar.llm.gray_index import GrayIndex
from tillstar.llm.simhash import drop_near_duplicates, group_by_simhash

pytestmark = pytest.mark.usefixtures("few_rows")


def _reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _brute_force(rows):
    ids, fingerprints = zip(
        *[(doc_id, _reference_simhash(text)) for doc_id, text, *_ in rows]
    )
    pairs = combinations(range(len(ids)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    labels = find_connected_components(len(ids), similar_pairs)
    for doc_id, fingerprint, label in zip(ids, fingerprints, labels):
        member_ids = [
            other_id
            for other_id, other_label in zip(ids, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def _collect_simhash_groups(docs_df, **options):
    rows = group_by_simhash(docs_df, **options).collect()
    return to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )


def _generate_near_duplicates():
    rng = random.Random(0)
    for cluster_id, cluster_size in enumerate([120, 20, 5, 2, *[1] * 30]):
        for _ in range(cluster_size):
            words = generate_text(cluster_id, 250).split()
            words[rng.randrange(250)] = generate_text(rng.random(), 1).upper()
            yield rng.choice([" ", "\t", " \r\n"]).join(words)


@pytest.mark.parametrize("page_rows, cell_rows", [(2048, 128), (7, 128), (16, 0.001)])
def test_groups_match_brute_force_across_page_and_cell_sizes(
    spark, monkeypatch, page_rows, cell_rows
):
    monkeypatch.setattr(simhash, "_CELL_ROWS", cell_rows)
    texts = [
        *_generate_near_duplicates(),
        "one",
        "ONE  two\x0bthree",
        "one two three four",
        "É é",
    ]
    expected = list(_brute_force(enumerate(texts)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 50
    assert _collect_simhash_groups(
        create_documents(spark, texts), page_rows=page_rows
    ) == to_multiset(expected)


def test_gray_index_finds_exactly_the_pairs_within_hamming_distance():
    rng = np.random.default_rng(0)
    ranks = np.unique(rng.integers(0, 1 << 14, 700).astype(np.uint64)) << np.uint64(50)
    fingerprints = ranks ^ (ranks >> np.uint64(1))
    count = len(ranks)
    actual = GrayIndex(fingerprints).search(
        fingerprints, np.arange(count) + 1, np.full(count, count), 4
    )
    expected = np.nonzero(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4, 1)
    )
    assert sorted(zip(*actual)) == sorted(zip(*expected))


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows):
    assert _collect_simhash_groups(with_conflicting_columns(odd_docs)) == to_multiset(
        _brute_force(odd_rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [(1, a), (1, a), (1, a + " "), (2, a), (2, b), (None, b)]
    rows += [(None, c), (None, c), (8, None), (9, "")]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = to_multiset(
        (row.doc_id, row.text and row.text.strip()) for row in deduplicated_df.collect()
    )
    assert actual == to_multiset([(1, a), (2, b), (None, c), (8, None)])


def test_empty_input_returns_no_rows(odd_docs):
    assert group_by_simhash(odd_docs.limit(0)).collect() == []
