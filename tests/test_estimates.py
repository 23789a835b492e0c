"""Test sketch-based estimates against exact results."""

from decimal import Decimal

import pytest

from tests.support import rows, fetch_sql_rows
from tillstar.plans import analytics
from tillstar.reports.estimates import ticket_quantiles


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers_are_within_five_percent_at_every_cube_level(
    spark, source_dir
):
    exact_rows = fetch_sql_rows(
        source_dir,
        """SELECT regionid, strftime(tdate, '%Y%m') AS month, count(*), count(DISTINCT customerid)
        FROM headers JOIN retail_stores USING (storeid)
        WHERE customerid IS NOT NULL AND tdate IS NOT NULL AND regionid IS NOT NULL
        GROUP BY CUBE (regionid, month) HAVING count(*) > 0""",
    )
    estimates_df = analytics.approx_distinct_customers(spark, source_dir)
    actual = {row[:2]: row[2:] for row in rows(estimates_df)}
    assert len(actual) == len(exact_rows)
    for region, month, transaction_count, customer_count in exact_rows:
        assert actual[region, month] == (
            transaction_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_ticket_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    exact_rows = fetch_sql_rows(
        source_dir,
        """SELECT regionid, calendar_year, list(ticket) FROM (
            SELECT regionid, calendar_year, storeid, tdate, tid, sum(revenue) AS ticket
            FROM facts GROUP BY ALL
        ) GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows(analytics.approx_ticket_quantiles(spark, source_dir))
    }
    assert len(actual) == len(exact_rows)
    for region, year, tickets in exact_rows:
        count, *estimates = actual[region, year]
        assert count == len(tickets)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in tickets
            assert (
                sum(ticket < estimate for ticket in tickets) / count <= quantile + 0.005
            )
            assert (
                sum(ticket <= estimate for ticket in tickets) / count
                >= quantile - 0.005
            )


def test_ticket_quantiles_preserve_decimals_beyond_double_precision(spark):
    ticket = Decimal("214748343025163.55")
    facts_df = spark.sql(
        f"SELECT 'R' regionid, 'S' storeid, DATE '2024-06-03' tdate, 't' tid, {ticket} revenue"
    )
    assert rows(ticket_quantiles(facts_df)) == [("R", 2024, 1, ticket, ticket, ticket)]


def _assert_heavy_products(actual, exact_counts):
    line_count = sum(exact_counts.values())
    assert {
        product for product, n in exact_counts.items() if n >= 0.005 * line_count
    } <= {r[0] for r in actual}
    for product, estimate, total in actual:
        assert total == line_count and exact_counts[product] >= 0.004 * line_count
        assert abs(estimate - exact_counts[product]) <= 0.001 * line_count


def test_finds_heavy_hitters_and_excludes_infrequent_products(spark, source_dir):
    exact_counts = dict(
        fetch_sql_rows(
            source_dir, "SELECT productid, count(*) FROM sold_lines GROUP BY ALL"
        )
    )
    _assert_heavy_products(
        rows(analytics.approx_heavy_products(spark, source_dir)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    product_expr = "IF(id % 200 = 0, 'heavy', IF(id % 260 = 1, 'light', string(id)))"
    lines_df = spark.range(100_000).selectExpr(f"{product_expr} AS productid")
    lines_df.write.parquet(str(tmp_path / "sold_lines.parquet"))
    exact_counts = dict(lines_df.groupBy("productid").count().collect())
    _assert_heavy_products(
        rows(analytics.approx_heavy_products(spark, str(tmp_path))), exact_counts
    )
