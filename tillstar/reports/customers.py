"""Customer reports: profiles, RFM scores, cohort retention and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index, month_year
from tillstar.functions.money import TOTAL_TYPE, total
from tillstar.functions.text import lower_ascii
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.numbering import running_totals
from tillstar.sources.scratch import materialize


def customer_profiles(facts: DataFrame) -> DataFrame:
    """Return each customer's latest transaction date, distinct transaction count and revenue."""
    return facts.groupBy("customerid").agg(
        F.max("tdate").alias("last_date"),
        F.count_distinct("tid").alias("transactions"),
        total("revenue").alias("revenue"),
    )


def rfm_scores(facts: DataFrame, max_score: int = 5) -> DataFrame:
    """Score customer recency, frequency and revenue from 1 to ``max_score`` by percentile rank.

    Scores are exact, and ties get the same score. Only distinct values are ranked, which gives
    a minimum threshold for each score. Customers are then compared against those thresholds.
    """
    profiles = materialize(customer_profiles(facts))
    measures = {
        "recency_score": F.unix_date("last_date"),
        "frequency_score": F.col("transactions"),
        "revenue_score": F.col("revenue"),
    }
    values = F.array(*[value.cast(TOTAL_TYPE) for value in measures.values()])
    histogram = (
        profiles.select(F.posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .agg(F.count("*").alias("customers"))
    )
    # Each measure counts every customer once, so the modulo resets the running count per measure.
    num_customers = max(profiles.count(), 1)
    score_expr = F.expr(
        f"1 + {max_score} * ((so_far - customers) % {num_customers}) div {num_customers}"
    )
    thresholds = (
        running_totals(histogram, ["measure", "value"], {"so_far": F.col("customers")})
        .groupBy("measure", score_expr.alias("grade"))
        .agg(F.min("value").alias("value"))
        .collect()
    )
    scores = {}
    for measure_index, (name, value) in enumerate(measures.items()):
        scores[name] = F.lit(1)
        for threshold in sorted(
            row for row in thresholds if row.measure == measure_index
        ):
            scores[name] = F.when(value >= threshold.value, threshold.grade).otherwise(
                scores[name]
            )
    return profiles.withColumns(scores)


def cohorts(facts: DataFrame) -> DataFrame:
    """Return active customers, revenue and retention by acquisition month and months elapsed."""
    first_month = F.min("month").over(Window.partitionBy("customerid"))
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        facts.groupBy("customerid", F.trunc("tdate", "month").alias("month"))
        .agg(total("revenue").alias("revenue"))
        .withColumn("first_month", first_month)
        .groupBy(
            month_year("first_month").alias("cohort"),
            (month_index("month") - month_index("first_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select("cohort", "months_since", "active_customers", "cohort_size", "revenue")
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def account_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts transitively linked by a matching name and zip anywhere in their history.

    Names and zips are trimmed before matching, and ASCII letters in names are lowercased. Accounts
    that share a match key are each linked to their minimum customer id rather than pairwise.
    """
    match_key = ["name", "zip"]
    normalized = accounts.select(
        "customerid",
        lower_ascii(F.trim("customername")).alias("name"),
        F.trim("customerzip").alias("zip"),
    ).filter("name != '' AND zip != ''")
    min_ids = normalized.groupBy(*match_key).agg(F.min("customerid").alias("hub"))
    edges = lookup_join(normalized, min_ids, match_key).selectExpr(
        "hub AS a", "customerid AS b"
    )

    components = materialize(
        connected_components(edges).withColumnRenamed("vertex", "customerid")
    )
    groups = components.groupBy("component").agg(
        F.min("customerid").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select("customerid")
        .distinct()
        .join(lookup_join(components, groups, ["component"]), "customerid", "left")
        .selectExpr(
            "customerid",
            "coalesce(group_id, customerid) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
