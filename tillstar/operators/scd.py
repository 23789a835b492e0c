"""Change detection and versioning for Type 2 slowly changing dimensions (SCD2).

A version is valid from ``valid_from`` to ``valid_until``, inclusive. These operators return only
the changed rows, which the caller upserts into the target dimension.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.numbering import KEY_SLICES, assign_keys
from tillstar.operators.rows import get_latest_records, union_by_name

# Status codes for current and superseded versions, and the sentinel end date for open versions.
CURRENT = "C"
SUPERSEDED = "N"
OPEN_END = date(2030, 1, 1)

VALIDITY_COLUMNS = ("valid_from", "valid_until", "status")


@dataclass(frozen=True)
class Dimension:
    """Column specification for an SCD2 table.

    ``member`` is the business key. A change in any ``tracked`` column creates a new version.
    Without a surrogate ``key``, a version is identified by its business key and ``valid_from``.
    New surrogate keys are assigned in ``key_slices`` slices; see ``assign_keys``.
    """

    member: tuple[str, ...]
    tracked: tuple[str, ...]
    key: str | None = None
    open_end: date = OPEN_END
    key_slices: int = KEY_SLICES

    @property
    def columns(self) -> list[str]:
        """All stored columns."""
        return [
            *self.member,
            *([self.key] if self.key else []),
            *self.tracked,
            *VALIDITY_COLUMNS,
        ]

    @property
    def recency(self) -> str:
        """The tiebreaker column used when a member has multiple current rows."""
        return self.key or "valid_from"


def is_current() -> Column:
    """Return a predicate that matches rows with current status."""
    return F.col("status") == CURRENT


def current_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's current row, taking the latest if an invalid history has several."""
    return get_latest_records(
        df.filter(is_current()), dimension.member, dimension.recency
    )


def validity_from(effective_date: date, dimension: Dimension) -> dict[str, Column]:
    """Return the validity columns for a current version starting on ``effective_date``."""
    values = (effective_date, dimension.open_end, CURRENT)
    return {
        name: F.lit(value) for name, value in zip(VALIDITY_COLUMNS, values, strict=True)
    }


def open_versions(
    df: DataFrame, dimension: Dimension, effective_date: date
) -> DataFrame:
    """Mark the rows of ``df`` as current from ``effective_date``."""
    return df.withColumns(validity_from(effective_date, dimension)).select(
        *dimension.columns
    )


def close_versions(df: DataFrame, effective_date: date) -> DataFrame:
    """Mark the rows of ``df`` as superseded, ending the day before ``effective_date``."""
    end_date = effective_date - timedelta(days=1)
    return df.withColumns({"valid_until": F.lit(end_date), "status": F.lit(SUPERSEDED)})


def create_versions(
    df: DataFrame,
    dimension: Dimension,
    effective_date: date,
    target_df: DataFrame | None = None,
) -> DataFrame:
    """Create a current version starting on ``effective_date`` for each row of ``df``.

    New surrogate keys are greater than every key in ``target_df``.
    """
    if dimension.key:
        df = assign_keys(
            df, dimension.key, dimension.member, target_df, dimension.key_slices
        )
    return open_versions(df, dimension, effective_date)


def find_new_members(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return source rows whose business key is not in ``target_df`` under any status."""
    existing_keys_df = target_df.select(*dimension.member).distinct()
    return source_df.join(existing_keys_df, list(dimension.member), "left_anti")


def detect_changes(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return source rows that have no current version in ``target_df`` or differ from it.

    ``source_df`` must have one row per member. ``change_type`` is ``new`` for a member not in the
    target, ``reopened`` for one with no current row, and otherwise ``changed``, in which case the
    ``changed_columns`` array and ``current_row`` struct are populated. Comparisons are exact and
    null-safe. Members missing from the source are ignored.
    """
    current_row = F.max_by(
        F.struct(*dimension.columns), F.when(is_current(), F.col(dimension.recency))
    )
    existing_df = target_df.groupBy(*dimension.member).agg(
        current_row.alias("current_row"), F.count("*").alias("_versions")
    )
    diff_exprs = [
        F.when(~F.col(name).eqNullSafe(F.col(f"current_row.{name}")), name)
        for name in dimension.tracked
    ]
    has_current = F.col("current_row").isNotNull()
    change_type = (
        F.when(F.col("_versions").isNull(), "new")
        .when(~has_current, "reopened")
        .when(F.size("changed_columns") > 0, "changed")
    )
    return (
        source_df.select(*dimension.member, *dimension.tracked)
        .join(existing_df, list(dimension.member), "left")
        .withColumn(
            "changed_columns",
            F.when(has_current, F.array_compact(F.array(*diff_exprs))),
        )
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
        .drop("_versions")
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    dimension: Dimension,
    effective_date: date,
    amend: bool = True,
) -> DataFrame:
    """Return the versions to close and open on ``effective_date``, given ``detect_changes`` output.

    With ``amend``, a second change on the same day updates that day's version in place and keeps
    its key, which avoids leaving a version whose ``valid_until`` precedes its ``valid_from``.
    """
    is_amendment = F.col("current_row.valid_from").eqNullSafe(effective_date) & F.lit(
        amend
    )
    recency = F.col(f"current_row.{dimension.recency}")
    changed_keys_df = changes_df.select(
        *dimension.member, F.when(is_amendment, recency).alias("_spared")
    )
    superseded_df = lookup_join(
        target_df.filter(is_current()), changed_keys_df, dimension.member
    ).filter(~F.col(dimension.recency).eqNullSafe(F.col("_spared")))
    amended_df = changes_df.filter(is_amendment).withColumn(dimension.recency, recency)
    return union_by_name(
        [
            close_versions(superseded_df, effective_date).select(*dimension.columns),
            open_versions(amended_df, dimension, effective_date),
            create_versions(
                changes_df.filter(~is_amendment), dimension, effective_date, target_df
            ),
        ]
    )
