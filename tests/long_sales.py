"""Measure shuffle volume on ``SmallChain`` with large synthetic sales, so line items dominate."""

from datetime import date, datetime
from decimal import Decimal

from tests.small_chain import SmallChain
from tests.support import changed_settings, measure_shuffled_rows

_PRODUCTS = _SALES = 200
# Disable broadcast joins to mimic large-cluster plans. Codegen is not worth its cost on small data.
_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "2",
}


def measure_shuffled_rows_per_line(spark, base_dir, query, adaptive=False) -> float:
    """Return the number of rows ``query`` shuffles per line item. 1% of the sales arrive late."""
    chain = SmallChain(spark, base_dir / "source")
    product_ids = [f"p{n}" for n in range(_PRODUCTS)]
    chain.add(
        "sale_products",
        *[
            (product_id, product_id, Decimal(1), "V1", "S")
            for product_id in product_ids
        ],
    )
    chain.add(
        "rental_products", ("raft", "Raft", "V1", "B", 15, 80), at=datetime(2024, 1, 1)
    )
    for sale_index in range(_SALES):
        sale_date = date(2024, 12, 20 if sale_index % 100 else 25)
        extracted_at = datetime(sale_date.year, sale_date.month, sale_date.day, 12)
        chain.add(
            "sale_transactions",
            (f"t{sale_index}", "ann", "H1", sale_date),
            at=extracted_at,
        )
        chain.add(
            "sold_lines",
            *[(product_id, f"t{sale_index}", 1) for product_id in product_ids],
            at=extracted_at,
        )
    source = chain.source()
    event_log_dir = base_dir / "events"
    event_log_dir.mkdir()

    def run_query():
        query(spark, source.root).write.format("noop").mode("append").save()

    with changed_settings(spark, {**_SETTINGS, "spark.sql.adaptive.enabled": adaptive}):
        return measure_shuffled_rows(spark, event_log_dir, run_query) / (
            _PRODUCTS * _SALES
        )
