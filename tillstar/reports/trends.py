"""Revenue trends over time and across regions and categories."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index, month_year
from tillstar.functions.money import TOTAL_TYPE, total, sum_if
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.star.labels import SALE, is_kind

CUBE_DIMENSIONS = ("regionid", "categoryid", "month_year")

# Each cube cell is encoded as an integer with one bit field per dimension, where 0 means "all".
# Masking out fields of a base (finest-grain) cell id gives the ids of the cells it rolls up to.
_FIELD_BITS = 21
_FIELD_MASKS = [
    (2**_FIELD_BITS - 1) << _FIELD_BITS * index for index in range(len(CUBE_DIMENSIONS))
]
_LEVEL_MASKS = [sum(masks) for masks in product(*[(mask, 0) for mask in _FIELD_MASKS])]


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Cube revenue and exact distinct transaction and customer counts over ``CUBE_DIMENSIONS``.

    A null dimension means the row aggregates all values of that dimension.
    """
    facts = materialize(
        facts.select(*CUBE_DIMENSIONS, "tid", "customerid", "revenue_source", "revenue")
    )
    # These unpartitioned windows rank only base cells: at most regions * categories * months rows.
    cell_id = sum(
        F.shiftleft(
            F.dense_rank().over(Window.orderBy(dim)).cast("long"), _FIELD_BITS * index
        )
        for index, dim in enumerate(CUBE_DIMENSIONS)
    )
    sales = sum_if(is_kind(SALE), "revenue").alias("sales_revenue")
    base_cells = facts.groupBy(*CUBE_DIMENSIONS).agg(
        total("revenue").alias("revenue"), sales
    )
    base_cells = materialize(base_cells.withColumn("cell", cell_id))

    rollup_cell_id = F.explode(
        F.array(*[F.expr(f"cell & {mask}") for mask in _LEVEL_MASKS])
    )
    dimension_exprs = {
        dim: F.expr(f"IF(cell & {mask} = 0, NULL, {dim})")
        for dim, mask in zip(CUBE_DIMENSIONS, _FIELD_MASKS, strict=True)
    }
    encoded_facts = lookup_join(
        facts, base_cells.select(*CUBE_DIMENSIONS, "cell"), CUBE_DIMENSIONS
    )
    return (
        base_cells.withColumn("cell", rollup_cell_id)
        .withColumns(dimension_exprs)
        .groupBy("cell", *CUBE_DIMENSIONS)
        .agg(
            total("revenue").alias("revenue"),
            total("sales_revenue").alias("sales_revenue"),
        )
        .join(_count_distinct_per_cell(encoded_facts, "tid", "transactions"), "cell")
        .join(
            _count_distinct_per_cell(encoded_facts, "customerid", "customers"), "cell"
        )
        .drop("cell")
    )


def _count_distinct_per_cell(
    encoded_facts: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Count the distinct values of ``column`` in each cell at every level of the cube.

    Spark's built-in cube would shuffle eight copies of each fact for each distinct count. Instead,
    each value's base cells are collected once, and only that bounded set is exploded.
    """
    levels = [
        f"array_distinct(transform(cells, cell -> cell & {mask}))"
        for mask in _LEVEL_MASKS
    ]
    return (
        encoded_facts.groupBy(column)
        .agg(F.collect_set("cell").alias("cells"))
        .selectExpr(f"explode(concat({', '.join(levels)})) AS cell")
        .groupBy("cell")
        .agg(F.count("*").alias(output_col))
    )


def rolling_store_revenue(facts: DataFrame) -> DataFrame:
    """Return each store's daily revenue with rolling, month-to-date and year-to-date totals.

    Missing days between a store's first and last transaction are filled with zero. Each window
    holds at most one row per calendar day, regardless of transaction volume.
    """
    store_window = Window.partitionBy("storeid").orderBy("tdate")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("tdate").over(store_window), 1), "tdate"
    )
    daily_revenue = (
        facts.groupBy("storeid", "tdate")
        .agg(total("revenue").alias("revenue"))
        .withColumn("until", gap_end_date)
        .selectExpr(
            "storeid", "revenue", "posexplode(sequence(tdate, until)) AS (since, tdate)"
        )
        .selectExpr("storeid", "tdate", "IF(since = 0, revenue, 0) AS total_revenue")
    )

    def build_to_date_window(period: str) -> WindowSpec:
        return Window.partitionBy("storeid", F.trunc("tdate", period)).orderBy("tdate")

    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "revenue_28d": store_window.rowsBetween(-27, 0),
        "revenue_mtd": build_to_date_window("month"),
        "revenue_ytd": build_to_date_window("year"),
    }
    return daily_revenue.withColumns(
        {
            name: F.sum("total_revenue").over(spec).cast(TOTAL_TYPE)
            for name, spec in windows.items()
        }
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Compare monthly revenue per region and category with one and twelve months earlier."""
    month_window = Window.partitionBy("regionid", "categoryid").orderBy(
        month_index("month")
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    prev_year_revenue = F.col("previous_year_revenue")
    yoy_growth = (F.col("revenue") - prev_year_revenue).cast(
        "double"
    ) / prev_year_revenue.cast("double")
    return (
        facts.groupBy(
            "regionid", "categoryid", F.trunc("tdate", "month").alias("month")
        )
        .agg(total("revenue").alias("revenue"))
        .select(
            "regionid",
            "categoryid",
            month_year("month").alias("month_year"),
            "revenue",
            lag_revenue(1).alias("previous_month_revenue"),
            lag_revenue(12).alias("previous_year_revenue"),
        )
        .withColumn("year_growth", F.when(prev_year_revenue > 0, yoy_growth))
    )
