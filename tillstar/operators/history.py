"""Operators to rebuild full SCD Type 2 histories from extracts, and to audit and repair them.

Rows are always reduced to one per member and day before a window function is applied, so a window
partition is bounded by the number of days, however many rows the member has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import get_latest_records
from tillstar.operators.scd import (
    CURRENT,
    SUPERSEDED,
    VALIDITY_COLUMNS,
    Dimension,
    is_current,
)


def history_window(dimension: Dimension) -> WindowSpec:
    """Return a window partitioned by member and ordered by ``valid_from``."""
    return Window.partitionBy(*dimension.member).orderBy("valid_from")


def get_end_of_day_states(
    extracts: DataFrame, natural_key: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return each member's latest row per day by ``timestamp_col``, with the day as ``valid_from``."""
    dated = extracts.withColumn("valid_from", F.col(timestamp_col).cast("date"))
    return get_latest_records(dated, [*natural_key, "valid_from"], timestamp_col)


def build_history(states: DataFrame, dimension: Dimension) -> DataFrame:
    """Collapse one state per member and ``valid_from`` into versions without gaps or overlaps.

    A state starts a version if it is the member's first or differs from the previous state in a
    tracked column. Adds ``valid_until``, ``status`` and a 1-based ``version``.
    """
    window = history_window(dimension)
    version_starts = states.withColumn("_starts", _is_version_start(dimension)).filter(
        "_starts"
    )
    end_cols = _validity_end_columns(F.lead("valid_from").over(window), dimension)
    return version_starts.withColumns(
        {**end_cols, "version": F.row_number().over(window)}
    ).drop("_starts")


def multi_version_members(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return members with more than one row, with their total and current version counts."""
    return (
        history.groupBy(*dimension.member)
        .agg(
            F.count("*").alias("versions"),
            F.count_if(is_current()).alias("current_versions"),
        )
        .filter("versions > 1")
    )


def distinct_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return distinct versions, ignoring surrogate keys; ``copies`` > 1 means a duplicate insert."""
    version_cols = [*dimension.member, *dimension.tracked, *VALIDITY_COLUMNS]
    return history.groupBy(*version_cols).agg(F.count("*").alias("copies"))


def point_in_time(
    history: DataFrame, dimension: Dimension, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return a snapshot of the dimension for each of ``as_of_dates``, identified by ``as_of``.

    A null validity date is unbounded. Where intervals overlap, the highest surrogate key is
    selected, and ``valid_rows`` gives the number of matching rows.
    """
    is_valid = F.col("as_of").between(
        F.coalesce("valid_from", "as_of"), F.coalesce("valid_until", "as_of")
    )
    latest_values = [
        F.max_by(name, dimension.key).alias(name) for name in dimension.tracked
    ]
    return (
        history.withColumn("as_of", F.explode(F.lit(sorted(set(as_of_dates)))))
        .filter(is_valid)
        .groupBy("as_of", *dimension.member)
        .agg(
            F.max(dimension.key).alias(dimension.key),
            *latest_values,
            F.count("*").alias("valid_rows"),
        )
    )


def audit_intervals(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return members without exactly one current row, or with invalid intervals, overlaps or gaps.

    A valid interval overlaps if it starts on or before the latest end date of the preceding rows,
    and leaves a gap if it starts more than a day after that. Of rows with the same start date, all
    but one count as overlaps.
    """
    is_valid = F.col("valid_until") >= F.col("valid_from")
    by_start = history.groupBy(*dimension.member, "valid_from").agg(
        F.count("*").alias("rows"),
        F.count_if(is_current()).alias("current"),
        F.count_if(is_valid).alias("usable"),
        F.max(F.when(is_valid, F.col("valid_until"))).alias("ends"),
    )
    max_prior_end = F.max("ends").over(
        history_window(dimension).rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_end = F.when(
        F.col("usable") > 0, F.datediff("valid_from", max_prior_end)
    )
    return (
        by_start.withColumn("beyond_reach", days_since_end)
        .groupBy(*dimension.member)
        .agg(
            F.sum("current").alias("current_rows"),
            F.expr("sum(rows - usable) AS bad_intervals"),
            F.expr(
                "sum(greatest(usable - 1, 0)) + count_if(beyond_reach <= 0) AS overlap_rows"
            ),
            F.expr("count_if(beyond_reach > 1) AS gap_rows"),
        )
        .filter("current_rows != 1 OR bad_intervals + overlap_rows + gap_rows > 0")
    )


def expired_versions(
    published: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """End-date and return the current ``published`` rows superseded by a later ``staged`` version."""
    version_key = [*dimension.member, "valid_from"]
    current = published.filter(is_current())
    start_dates = (
        staged.select(*version_key, F.col("valid_from").alias("_staged"))
        .unionByName(current.select(*version_key), allowMissingColumns=True)
        .groupBy(*version_key)
        .agg(F.max("_staged").alias("_staged"))
    )
    successors = start_dates.select(
        *version_key, _next(F.col("_staged"), dimension).alias("_next")
    )
    expired = lookup_join(current, successors.filter("_next IS NOT NULL"), version_key)
    return expired.withColumns(_validity_end_columns(F.col("_next"), dimension)).drop(
        "_next"
    )


def repair_history(
    history: DataFrame, dimension: Dimension, default_start: date
) -> DataFrame:
    """Map each row of a corrupt history to the ``surviving_key`` and validity of its clean version.

    A null ``valid_from`` becomes ``default_start``; existing end dates and statuses are ignored.
    The row with the highest surrogate key is selected for each day, and consecutive selected rows
    with equal values merge into the first. Rows whose own key survives form the repaired dimension.
    """
    version_key = [*dimension.member, "valid_from"]
    dated = history.withColumn(
        "valid_from", F.coalesce("valid_from", F.lit(default_start))
    )
    dated = dated.select(dimension.key, *version_key, *dimension.tracked)
    is_start = F.col("_starts")
    surviving_key = F.last(F.when(is_start, F.col(dimension.key)), ignorenulls=True)
    versions = (
        get_latest_records(dated, version_key, dimension.key)
        .withColumn("_starts", _is_version_start(dimension))
        .select(
            *version_key,
            surviving_key.over(history_window(dimension)).alias("surviving_key"),
            F.max(F.when(is_start, F.col("valid_from")))
            .over(history_window(dimension))
            .alias("_begins"),
            _next(F.when(is_start, F.col("valid_from")), dimension).alias("_next"),
        )
    )
    validity_cols = {
        "valid_from": F.col("_begins"),
        **_validity_end_columns(F.col("_next"), dimension),
    }
    return (
        lookup_join(dated, versions, version_key)
        .withColumns(validity_cols)
        .drop("_begins", "_next")
    )


def _is_version_start(dimension: Dimension) -> Column:
    values = F.struct(*dimension.tracked)
    return ~values.eqNullSafe(F.lag(values).over(history_window(dimension)))


def _next(date_col: Column, dimension: Dimension) -> Column:
    """Return the minimum ``date_col`` among the member's later rows."""
    # A preceding frame in descending order takes one pass; a following frame rescans for every row.
    descending_window = Window.partitionBy(*dimension.member).orderBy(
        F.desc("valid_from")
    )
    return F.min(date_col).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _validity_end_columns(
    next_start: Column, dimension: Dimension
) -> dict[str, Column]:
    return {
        "valid_until": F.coalesce(F.date_sub(next_start, 1), F.lit(dimension.open_end)),
        "status": F.when(next_start.isNull(), CURRENT).otherwise(SUPERSEDED),
    }
