"""Test the built-in corpus queries on the sample corpus against reference SQL and tokenizers."""

from hashlib import sha256
from math import ceil
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import to_multiset
from tests.support import assert_same_table
from tillstar.llm import queries
from tillstar.llm.expected import load_expected_sql, load_expected_sql_without_models

EXPECTED = {**load_expected_sql(), **load_expected_sql_without_models()}


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(EXPECTED[name]))
    result = getattr(queries, name)(spark, sample_dir).toArrow()
    actual = (
        result if name in load_expected_sql() else result.select(expected.column_names)
    )
    assert_same_table(actual, expected)


def test_sentence_piece_digests_match_reference(
    spark, sample_dir, tokenizer_dir, texts
):
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    expected = []
    for doc_id, ids in zip(texts, reference.encode(list(texts.values()))):
        hash_inputs = ",".join(map(str, ids)), reference.decode(ids)
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(
        queries.sentence_piece_digests(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_packing_matches_reference_token_ids_and_is_near_optimal(
    spark, sample_dir, tokenizer_dir, texts
):
    reference = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    ids = {
        doc_id: np.array([*reference.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    for row in chunks:
        assert row.ids_crc32 == crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    assert sum(row.length for row in chunks) == n_tokens
    assert len({row.sequence_id for row in chunks}) <= 1.005 * ceil(n_tokens / 2048)


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(
    spark, large_sample_dir
):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, large_sample_dir)
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
