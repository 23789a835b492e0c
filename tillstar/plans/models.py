"""Machine learning models, trained on earlier data so the latest can serve as a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.learning import recommendations
from tillstar.learning.categories import suggest_categories
from tillstar.learning.returns import predict_return_probability
from tillstar.learning.segments import segment_customers
from tillstar.learning.traffic import forecast_traffic
from tillstar.plans.dry_run import YEAR_END
from tillstar.sources.extracts import Extracts
from tillstar.star import dimensions
from tillstar.star.facts import headers, source_facts


def store_traffic_forecast(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast each store's daily transactions from ``start``, with actuals for comparison."""
    extracts = Extracts(spark, source_dir)
    transactions_df = headers(extracts, ["storeid", "tdate"])
    return forecast_traffic(transactions_df, extracts["retail_stores"], start, days)


def customer_segments(
    spark: SparkSession, source_dir: str, today: date = YEAR_END.day
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue.

    Segment 4 has the highest spend.
    """
    return segment_customers(source_facts(Extracts(spark, source_dir)), today)


def customer_return_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = date(2024, 9, 30),
    days: int = 92,
) -> DataFrame:
    """Predict each customer's probability of transacting within ``days`` days after ``cutoff``.

    The horizon defaults to one quarter. The result includes the actual outcome.
    """
    extracts = Extracts(spark, source_dir)
    transactions_df = headers(extracts, ["customerid", "tdate"])
    return predict_return_probability(
        transactions_df, extracts["customer_accounts"], cutoff, days
    )


def product_category_suggestion(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict a category for sale products that are new since ``cutoff`` or lack a known one."""
    extracts = Extracts(spark, source_dir)
    return suggest_categories(
        extracts["sale_products"], extracts["product_categories"], cutoff
    )


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend the top ten products that each customer has not yet bought or rented."""
    extracts = Extracts(spark, source_dir)
    return recommendations.recommend(
        recommendations.get_first_acquisitions(extracts),
        dimensions.customers(extracts),
        recommendations.get_catalogue_products(extracts),
    )
