"""Test the pipeline on a small corpus with injected defects. The toxic terms are made up."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)
from tillstar.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("few_rows")
FOOTER = "Follow us for more"
PASSAGE = generate_text("passage", 60)
TOXIC_DOC_IDS = range(100, 300, 4)


def _generate_texts():
    texts = {i: generate_text(i, 80) for i in range(300)}
    texts.update(
        {i: f"grobwit {texts[i]} you snarfhead grobwit" for i in TOXIC_DOC_IDS}
    )
    texts.update({i: f"{texts[i]}\n{FOOTER}" for i in range(10, 20)})
    texts[30] = texts[31] = generate_text("article", 1500)
    texts[32] = texts[30] + " edited"
    texts.update({i: f"{generate_text(i, 300)} <{i}{PASSAGE}{i}>" for i in (41, 52)})
    return texts


def _write_corpus(spark, corpus_dir, rows, labels):
    create_dataframe(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def _run_stages(spark, docs, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        yield docs


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    texts = _generate_texts()
    rows = [(i, text, "en", f"site {i % 7}", len(text)) for i, text in texts.items()]
    corpus_dir = _write_corpus(
        spark, tmp_path, rows, [(i, int(i in TOXIC_DOC_IDS)) for i in texts]
    )
    docs = create_dataframe(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = _run_stages(spark, docs, corpus_dir)

    def assert_next_stage_output(expected):
        result_df = next(stage_outputs)
        assert result_df.dtypes == docs.dtypes
        actual = {row.doc_id: (row.text, row.n_chars) for row in result_df.collect()}
        assert actual == {i: (text, len(text)) for i, text in expected.items()}

    texts = {i: text for i, text in texts.items() if i not in TOXIC_DOC_IDS}
    assert_next_stage_output(texts)
    texts.update({i: texts[i].removesuffix(f"\n{FOOTER}") for i in range(11, 20)})
    assert_next_stage_output(texts)
    del texts[31], texts[32]
    assert_next_stage_output(texts)
    texts[52] = texts[52].replace(PASSAGE, "")
    assert_next_stage_output(texts)

    chunks = next(stage_outputs).collect()
    seq_lengths = Counter()
    for chunk in chunks:
        seq_lengths[chunk.sequence_id] += chunk.length
    assert {chunk.doc_id for chunk in chunks} == set(texts) and max(
        seq_lengths.values()
    ) <= 2048


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, odd_docs
):
    docs = with_conflicting_columns(odd_docs)
    *cleaned_dfs, packed_df = _run_stages(
        spark, docs, _write_corpus(spark, tmp_path, [], [])
    )
    assert [result_df.count() for result_df in cleaned_dfs] == [12, 12, 7, 7]
    for result_df in cleaned_dfs:
        assert result_df.dtypes == docs.dtypes
        assert {value for row in result_df.collect() for value in row[5:]} == {"theirs"}
    assert packed_df.filter("piece = 0").count() == 7


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
