"""Allow or block URLs using site rules, with gradient-boosted trees as the fallback.

The trees use only features derived from the URL. They are fitted on a bounded sample and compiled
to a single SQL expression, so classifying a crawl needs only built-in column functions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    ascii_lower,
    null_to_empty,
    wrap_input_columns,
    restore_input_columns,
)
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Maps each suffix type to its source column and extraction regex.
_SUFFIXES = {
    "top_level": ("host", r"\.([^.]+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]+\.[^.]+)\z"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,5})\z"),
}
# With fewer hosts than this, a suffix's block rate would just leak their labels.
_MIN_SUFFIX_HOSTS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching ``host``, its subdomains and the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Statistics for each suffix type, and a SQL expression for the block probability."""

    suffixes: dict[str, DataFrame]
    probability: str


def label_by_host_terms(urls_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Generate weak labels: a ``url`` is ``blocked`` if any token of its host is in ``terms``."""
    host_tokens = F.split("host", "[^a-z]+")
    has_term = F.arrays_overlap(host_tokens, F.lit(list(terms)).cast("array<string>"))
    return _parse_urls(urls_df.select("url")).select("url", has_term.alias("blocked"))


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 12,
    max_depth: int = 3,
) -> UrlModel:
    """Train on rows of ``url`` and boolean ``blocked``, ignoring rows with a null label.

    Suffix statistics cover all rows. The trees are fitted on the ``max_examples`` distinct rows
    with the lowest URL hashes. With only one class the model is constant; with no examples it is 0.
    """
    examples_df = (
        labelled_df.select(null_to_empty("url"), F.col("blocked").cast("double"))
        .dropna()
        .distinct()
    )
    with materialized(examples_df) as examples_df:
        suffix_stats = _suffix_statistics(_parse_urls(examples_df))
        sample_df = examples_df.orderBy(F.xxhash64("url"), "url", "blocked").limit(
            max_examples
        )
        features_df, feature_cols = _with_features(_parse_urls(sample_df), suffix_stats)
        with materialized(features_df.select("blocked", *feature_cols)) as train_df:
            return UrlModel(
                suffix_stats,
                _fit_trees_as_sql(train_df, feature_cols, num_trees, max_depth),
            )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest matching rule applies, with ties going to the earlier rule. If none matches,
    ``rule`` is null and the URL is blocked when the model's ``score`` is at least ``threshold``.
    A URL that is null or lacks ``://`` has an empty host and path. URLs are not truncated, and
    duplicate rows get the same result. Other columns are preserved unless they share a name with
    an output column. Empty input gives an empty result.
    """
    features_df, _ = _with_features(
        _parse_urls(wrap_input_columns(pages_df, "url")), model.suffixes
    )
    scored_df = features_df.withColumns(
        {"score": F.expr(model.probability), "rule": _longest_matching_rule(rules)}
    )
    model_verdict = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return restore_input_columns(
        scored_df,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("rule.name"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
            "score": F.col("score"),
        },
    )


def _parse_urls(urls_df: DataFrame) -> DataFrame:
    parsed_df = urls_df.withColumn("url", null_to_empty("url")).withColumns(
        {
            "host": ascii_lower(F.regexp_extract("url", _HOST_AND_PATH, 1)),
            "path": F.regexp_extract("url", _HOST_AND_PATH, 2),
            "query": F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1),
        }
    )
    return parsed_df.withColumns(
        {
            suffix_type: F.regexp_extract(column, pattern, 1)
            for suffix_type, (column, pattern) in _SUFFIXES.items()
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _suffix_statistics(examples_df: DataFrame) -> dict[str, DataFrame]:
    stats_df = materialize(
        examples_df.unpivot(["host", "blocked"], list(_SUFFIXES), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(F.avg("blocked").alias("rate"), F.count_distinct("host").alias("hosts"))
        .filter(F.col("hosts") >= _MIN_SUFFIX_HOSTS)
    )
    return {
        suffix_type: stats_df.filter(F.col("kind") == suffix_type)
        .drop("kind")
        .toDF(suffix_type, f"{suffix_type}_rate", f"{suffix_type}_hosts")
        for suffix_type in _SUFFIXES
    }


def _with_features(
    urls_df: DataFrame, suffix_stats: dict[str, DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame with feature columns added, and their names. Missing values are -1."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    features = {
        **{
            f"{column}_length": F.length(column)
            for column in ("url", "host", "path", "query")
        },
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": F.try_divide(count_matches("url", "[0-9]"), F.length("url")),
        "host_digit_ratio": F.try_divide(
            count_matches("host", "[0-9]"), F.length("host")
        ),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches("query", "[^&;]+"),
        "escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
    }
    for suffix_type, stats_df in suffix_stats.items():
        urls_df = lookup_join(urls_df, stats_df, [suffix_type], "left")
        features.update(
            {name: F.col(name) for name in stats_df.columns if name != suffix_type}
        )
    imputed = {
        name: F.ifnull(expr.cast("double"), F.lit(-1.0))
        for name, expr in features.items()
    }
    return urls_df.withColumns(imputed), list(features)


def _entropy(column: str) -> Column:
    """Return the character-level Shannon entropy of ``column``, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(F.col(column), character)) / F.length(column)
        return acc - frequency * F.log2(frequency)

    characters = F.array_distinct(F.split(column, ""))
    return F.when(F.col(column) != "", F.aggregate(characters, F.lit(0.0), add_term))


def _fit_trees_as_sql(
    train_df: DataFrame, feature_cols: list[str], num_trees: int, max_depth: int
) -> str:
    block_rate = train_df.agg(F.avg("blocked")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return f"{block_rate}D"
    # A single sorted partition makes the fit deterministic, and is safe as the sample is bounded.
    sorted_df = train_df.coalesce(1).sortWithinPartitions("blocked", *feature_cols)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(sorted_df)
    gbt_model = GBTClassifier(
        labelCol="blocked", maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(assembled_df)
    margin = " + ".join(
        f"{weight}D * {_subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({margin})))"


def _subtree_to_sql(lines: Iterator[str], feature_cols: list[str]) -> str:
    """Consume one subtree's ``toDebugString`` lines and return it as nested SQL conditionals."""
    line = next(lines)
    split = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return f"{line.split()[-1]}D"
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)
    right_sql = _subtree_to_sql(lines, feature_cols)
    return f"if({feature_cols[int(split[1])]} <= {split[2]}D, {left_sql}, {right_sql})"
