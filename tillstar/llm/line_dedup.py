"""Remove boilerplate lines that appear on many distinct sites.

Lines are shuffled as 64-bit hashes. Each task aggregates a line's sites into a HyperLogLog sketch,
so even a line on a third of all pages shuffles only one small sketch per task. Exact site counts
are computed only when the estimate is too close to the threshold to be reliable. The boilerplate
hashes are then broadcast, so documents are cleaned without shuffling their text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import document_key, wrap_input_columns, restore_input_columns
from tillstar.llm.workers import prepare_workers
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, materialized

# An estimate is trusted when it is this many standard errors away from the threshold.
_STANDARD_ERRORS = 5
# Caps the boilerplate broadcast at 64 MB. Above this limit, the texts are shuffled once instead.
_MAX_BROADCAST_LINES = 1 << 22


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with its ``first_doc_id``.

    ``lines`` must contain ``line``, ``site`` and ``doc_id``. The ``sites`` output is an exact count
    when ``exact`` is true, and otherwise an estimate from a sketch with 2 ** ``sketch_bits``
    registers.
    """
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    n_sites = F.col("sites")
    estimates = lines.groupBy("line").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
    )
    with materialized(estimates.filter(n_sites >= min_sites - margin)) as candidates:
        accepted = candidates.filter(n_sites > min_sites + margin).withColumn(
            "exact", F.lit(False)
        )
        borderline = candidates.filter(n_sites <= min_sites + margin).drop("sites")
        exact_counts = (
            lookup_join(lines, borderline, ["line"])
            .groupBy("line", "first_doc_id")
            .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("exact"))
        )
        return materialize(
            accepted.unionByName(exact_counts.filter(n_sites >= min_sites))
        )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_column: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from each ``text``.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are always kept.
    With ``keep_first``, a line is also kept in the document with the lowest ``doc_id`` that
    contains it, so an article copied to many sites is not removed from the corpus entirely.

    Returns every row with its cleaned ``text``, ``n_lines`` and ``n_removed``; other columns are
    preserved unless they have those names. Null or empty text is unchanged and has no lines. Null
    sites are not counted, but their documents are still cleaned. Texts are processed in full.
    Duplicate rows do not affect site counts and are cleaned identically. Empty input produces
    empty output.
    """
    site_hash = F.when(F.col(site_column).isNotNull(), F.xxhash64(site_column)).alias(
        "site"
    )
    documents = wrap_input_columns(docs, document_key(), "text", site_hash)
    hashed_lines = (
        documents.select(
            "document",
            "site",
            F.posexplode(_split_lines("text")).alias("number", "line"),
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter(F.col("line") != "")
        .withColumn("line", F.xxhash64("line"))
    )
    with materialized(hashed_lines) as stored_lines:
        lines = stored_lines.withColumn("doc_id", F.col("document.doc_id"))
        boilerplate = find_boilerplate_lines(lines, min_sites)
        if boilerplate.count() <= _MAX_BROADCAST_LINES:
            marked_docs = _mark_boilerplate_without_shuffle(
                documents, boilerplate, keep_first
            )
        else:
            marked_docs = _mark_boilerplate_by_join(
                documents, lines, boilerplate, keep_first
            )

    marked_docs = marked_docs.withColumn("lines", _split_lines("input.text"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "cut"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return restore_input_columns(
        marked_docs,
        {
            "text": F.when(F.col("cut").isNull(), F.col("input.text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.zeroifnull(F.array_size("lines")).cast("long"),
            "n_removed": F.zeroifnull(F.array_size("cut")).cast("long"),
        },
    )


def _mark_boilerplate_without_shuffle(
    documents: DataFrame, boilerplate: DataFrame, keep_first: bool
) -> DataFrame:
    """Mark boilerplate lines using a broadcast lookup, without shuffling any rows.

    Returns each ``input`` with ``cut``: the indices of lines to remove, or null if there are none.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    lookup = (
        boilerplate.select("line", F.xxhash64("first_doc_id")).toArrow().sort_by("line")
    )
    broadcast_lookup = spark.sparkContext.broadcast(
        [column.to_numpy() for column in lookup.columns]
    )

    def find_boilerplate_indices(
        line_hashes: pa.Array, doc_hashes: pa.Array
    ) -> pa.Array:
        boilerplate_hashes, first_doc_hashes = broadcast_lookup.value
        bounds = np.pad(
            np.cumsum(line_hashes.value_lengths().fill_null(0).to_numpy()), (1, 0)
        )
        flat_hashes = line_hashes.flatten().to_numpy()
        positions = np.searchsorted(boilerplate_hashes, flat_hashes)
        matches = np.flatnonzero(positions < len(boilerplate_hashes))
        matches = matches[
            boilerplate_hashes[positions[matches]] == flat_hashes[matches]
        ]
        rows = np.searchsorted(bounds, matches, "right") - 1
        if keep_first:
            is_later_doc = (
                first_doc_hashes[positions[matches]] != doc_hashes.to_numpy()[rows]
            )
            matches = matches[is_later_doc]
            rows = rows[is_later_doc]
        offsets = np.searchsorted(matches, bounds).astype(np.int32)
        line_indices = (matches - bounds[rows]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, line_indices, mask=pa.array(np.diff(offsets) == 0)
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it into a downstream filter,
    # which would start a second Python worker.
    lookup_udf = F.arrow_udf(
        find_boilerplate_indices, "array<int>"
    ).asNondeterministic()
    line_hashes = F.transform(
        _split_lines("text"), lambda line: F.xxhash64(_trim_line(line))
    )
    return documents.select(
        "input", lookup_udf(line_hashes, F.xxhash64("document.doc_id")).alias("cut")
    )


def _mark_boilerplate_by_join(
    documents: DataFrame, lines: DataFrame, boilerplate: DataFrame, keep_first: bool
) -> DataFrame:
    """Mark the same lines as ``_mark_boilerplate_without_shuffle``, with no broadcast size limit."""
    lines_to_remove = lookup_join(lines, boilerplate, ["line"])
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
        )
    removals = materialize(
        lines_to_remove.groupBy("document").agg(F.collect_set("number").alias("cut"))
    )
    return lookup_join(
        documents.select("input", "document"), removals, ["document"], "left"
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _split_lines(text: str) -> Column:
    return F.when(F.col(text) != "", F.split(text, "\n"))
