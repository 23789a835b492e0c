"""Test substring deduplication against a brute-force index of all substrings."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    to_multiset,
    create_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import measure_shuffled_rows
from tillstar.llm import suffix_dedup, suffixes
from tillstar.llm.multikey_sort import multikey_sort
from tillstar.llm.suffix_dedup import remove_duplicate_substrings
from tillstar.llm.workers import prepare_workers

pytestmark = pytest.mark.usefixtures("few_rows")


def _brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded_docs:
        removed_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + length]] < doc_id
            ):
                removed_mask[offset : offset + length] = True
        span_bounds = np.flatnonzero(np.diff(np.pad(removed_mask, 1))).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(data), int(removed_mask.sum()), tuple(
            zip(span_bounds[::2], span_bounds[1::2])
        ), kept_bytes


def _collect_deduplicated_docs(docs_df, **options):
    rows = remove_duplicate_substrings(docs_df, **options).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(map(tuple, r.spans)), r.kept)
        for r in rows
    )


def _generate_overlapping_texts(count):
    rng = random.Random(0)
    shared_text = generate_text(0, 300)
    for i in range(count):
        starts = rng.choices(range(len(shared_text)), k=4)
        substrings = [
            shared_text[start : start + rng.choice([20, 45, 50, 55, 200])]
            for start in starts
        ]
        yield generate_text(i + 1, 5).join(substrings)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11), max_size=60
    )
)
def test_multikey_sort_returns_sort_order_and_run_boundaries(rows):
    rows = rows + rows[::3]
    order, run_bounds = multikey_sort(np.array(rows, np.uint8).reshape(-1, 11))
    sorted_rows = [rows[i] for i in order]
    assert sorted(order) == list(range(len(rows))) and sorted_rows == sorted(rows)
    assert run_bounds.tolist() == sorted(
        {*map(sorted_rows.index, sorted_rows), len(rows)}
    )


@pytest.mark.parametrize(
    "bucket_suffixes, fan_out", [(60, 1000), (60, 2), (250_000, 1000)]
)
def test_overlapping_substrings_match_brute_force(
    spark, monkeypatch, bucket_suffixes, fan_out
):
    monkeypatch.setattr(suffix_dedup, "_MAX_FAN_OUT", fan_out)
    texts = list(_generate_overlapping_texts(60))
    actual = _collect_deduplicated_docs(
        create_documents(spark, texts), bucket_suffixes=bucket_suffixes
    )
    assert actual == to_multiset(_brute_force(enumerate(texts), 50))


@pytest.mark.parametrize("length", [12, 20, 50])
def test_frequent_and_periodic_substrings_are_compared_across_buckets(spark, length):
    rng = random.Random(length)
    texts = [generate_text(9, 12)] * 80 + [
        "a" * 400,
        "ab" * 150,
        "a" * 70 + "\0" * 90,
        "\0" * 60,
    ]
    texts += ["".join(rng.choices("a\0", [9, 1], k=120)) for _ in range(30)]
    rng.shuffle(texts)
    actual = _collect_deduplicated_docs(
        create_documents(spark, texts),
        length=length,
        bucket_suffixes=20_000 // length**2 + 60,
    )
    assert actual == to_multiset(_brute_force(enumerate(texts), length))


def test_chunks_of_long_text_cover_each_substring_once(monkeypatch):
    monkeypatch.setattr(suffixes, "_PORTION_BYTES", 20_000)
    monkeypatch.setattr(suffixes, "_PORTION_SUFFIXES", 300)
    texts = [generate_text(1, 9000), "short", generate_text(2, 50)]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "variant": [0, 0, 0], "text": texts})
    substring_positions = [
        (doc_id, start)
        for chunk in suffixes.generate_anchored_suffixes(batch, 50)
        for doc_id, _, anchor, bytes_before, bytes_after in chunk.places.tolist()
        for start in range(anchor - bytes_before, anchor + bytes_after - 49)
    ]
    sizes = [len(text.encode()) for text in texts]
    assert substring_positions == [
        (doc_id, start)
        for doc_id, size in enumerate(sizes)
        for start in range(size - 49)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows):
    assert _collect_deduplicated_docs(
        with_conflicting_columns(odd_docs)
    ) == to_multiset(_brute_force(odd_rows, 50))


def test_text_drops_multibyte_characters_split_by_span_boundary(spark):
    shared = "0123456789" * 5
    rows = remove_duplicate_substrings(
        create_documents(spark, [f"{shared}é", f"ok {shared}è!", None])
    ).collect()
    assert to_multiset(
        (row.text, row.kept) for row in rows if row.doc_id
    ) == to_multiset([("ok !", b"ok \xa8!"), (None, b"")])


def test_filter_on_deduplicated_text_evaluates_udf_once(spark):
    deduplicated_df = remove_duplicate_substrings(
        create_documents(spark, [generate_text(0, 30)] * 2)
    )
    assert (
        get_physical_plan(deduplicated_df.filter("text != ''").select("text")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_texts_below_minimum_length_are_unchanged(spark):
    texts = ["the same short text"] * 40
    assert _collect_deduplicated_docs(create_documents(spark, texts)) == to_multiset(
        _brute_force(enumerate(texts), 50)
    )


def test_splitters_distribute_identical_texts_evenly(spark):
    ids = np.arange(9000)
    batch = pa.record_batch(
        {"doc_id": ids, "variant": 0 * ids, "text": ["a" * 50] * len(ids)}
    )
    prepare_workers(spark)
    splitters = suffix_dedup._sample_splitters(
        spark.createDataFrame(pa.table(batch)), 50, 640
    )
    sort_keys = next(suffixes.generate_anchored_suffixes(batch, 50)).sort_keys()
    assert np.bincount(np.searchsorted(splitters, sort_keys)).max() < 1.5 * 640


def test_empty_input_returns_no_rows(odd_docs):
    assert remove_duplicate_substrings(odd_docs.limit(0)).collect() == []


def test_unchanged_texts_are_not_shuffled(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "sha2(string(id % 990), 256) AS text"
    )
    deduplicated_df = remove_duplicate_substrings(docs_df)

    def collect_and_verify():
        removed_by_doc = {
            row.doc_id: row.n_removed for row in deduplicated_df.collect()
        }
        assert removed_by_doc == {
            doc_id: 64 if doc_id >= 990 else 0 for doc_id in range(1000)
        }

    assert measure_shuffled_rows(spark, tmp_path, collect_and_verify) < 100
