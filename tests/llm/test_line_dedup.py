"""Test boilerplate removal against exact distinct-site counts."""

from collections import defaultdict

import pytest

from tests.llm.support import to_multiset, create_dataframe, with_conflicting_columns
from tests.support import measure_shuffled_rows
from tillstar.llm import line_dedup
from tillstar.llm.line_dedup import find_boilerplate_lines, remove_boilerplate

pytestmark = pytest.mark.usefixtures("few_rows")
SCHEMA = "doc_id long, text string, source string"


def _brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")] |= {source} - {None}
    sites_by_line.pop("", None)
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        kept_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def _collect_cleaned_docs(docs, **options):
    cleaned_df = remove_boilerplate(docs, **options)
    return to_multiset(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_threshold_counts_distinct_sites_not_occurrences(
    spark, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rows = [(i, f"own {i}\nmenu of a\n\non two\n footer\r", "a") for i in range(30)]
    rows += [
        (30, "footer\non two\n\nfooter\t", "b"),
        (31, "footer", ""),
        (32, "\n\n", "c"),
    ]
    rows += [(None, "on two\nfooter", None), (31, "other\nfooter", None)]
    actual = _collect_cleaned_docs(create_dataframe(spark, rows, SCHEMA), min_sites=3)
    assert actual == to_multiset(_brute_force(rows, 3))
    assert (30, "on two\n", 4, 2) in actual


def test_keep_first_preserves_duplicate_lines_in_first_document(spark):
    rows = [(i, "an article\nin two lines", f"site {i}") for i in (5, 3, None, 9)]
    assert _collect_cleaned_docs(
        create_dataframe(spark, rows, SCHEMA), min_sites=3, keep_first=True
    ) == to_multiset([(3, rows[0][1], 2, 0), *[(i, "", 2, 2) for i in (5, None, 9)]])


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    lines_df = spark.range(1, 1000).selectExpr(
        "id AS line",
        "id AS doc_id",
        "explode(sequence(id * 1000 + 1, id * 1001)) AS site",
    )
    actual = find_boilerplate_lines(lines_df, min_sites=400, sketch_bits=7).collect()
    assert sorted(row.line for row in actual) == list(range(400, 1000))
    assert all(row.sites == row.line for row in actual if row.exact)
    assert any(row.sites != row.line for row in actual) and any(
        row.exact for row in actual
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows):
    rows = [(doc_id, text, source) for doc_id, text, _, source, _ in odd_rows]
    assert _collect_cleaned_docs(
        with_conflicting_columns(odd_docs), min_sites=2
    ) == to_multiset(_brute_force(rows, 2))


def test_empty_input_returns_no_rows(odd_docs):
    assert remove_boilerplate(odd_docs.limit(0)).collect() == []


def test_removes_boilerplate_without_shuffling_documents(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(i, f"own {i}\nfooter", f"site {i % 7}") for i in range(200)]
    cleaned_df = remove_boilerplate(create_dataframe(spark, rows, SCHEMA))

    def collect_and_verify():
        assert {row.text for row in cleaned_df.collect()} == {
            f"own {i}" for i in range(200)
        }

    assert measure_shuffled_rows(spark, tmp_path, collect_and_verify) == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_result_is_unchanged_above_broadcast_limit(spark, monkeypatch, keep_first):
    rows = [
        (i, f"menu\nown {i}\n\n footer\nmenu", f"site {i}") for i in (5, 3, None, 9, 3)
    ]
    rows += [(None, "no id", "a"), (None, "no id", "b"), (1, None, "a"), (2, "", "b")]
    docs = create_dataframe(spark, rows, SCHEMA)
    options = {"min_sites": 2, "keep_first": keep_first}
    broadcast_result = _collect_cleaned_docs(docs, **options)
    monkeypatch.setattr(line_dedup, "_MAX_BROADCAST_LINES", 2)
    assert _collect_cleaned_docs(docs, **options) == broadcast_result
    assert (9, "own 9\n", 5, 3) in broadcast_result
