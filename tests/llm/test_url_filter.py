"""Test site rules, URL parsing and the boosted tree classifier. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm.support import (
    to_multiset,
    create_dataframe,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tillstar.llm.queries import SITE_RULES
from tillstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_host_terms,
    train_url_model,
)

pytestmark = pytest.mark.usefixtures("few_rows")
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def _generate_labelled_urls(seed, count):
    """Yield labelled URLs. Blocked ones have a random host, bad suffix or many query parameters."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(["fine"] * 4 + ["host", "suffix", "query"])
        name = (
            f"{rng.getrandbits(64):x}"
            if kind == "host"
            else generate_text(rng.random(), 1)
        )
        suffix = "invalid" if kind == "suffix" else rng.choice(["example", "testing"])
        query = "&".join(
            ["k=v"] * (rng.randint(6, 9) if kind == "query" else rng.randint(0, 2))
        )
        path = "/".join(generate_text(rng.random(), rng.randint(0, 5)).split())
        yield f"https://{name}.{suffix}/{path}?{query}", kind != "fine"


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_dataframe(
            spark,
            [*_generate_labelled_urls(0, 900), (None, False), ("x", None)],
            LABELLED_URL_SCHEMA,
        )
    )


def _classify_urls(spark, model, urls, rules=SITE_RULES):
    return classify_urls(
        create_dataframe(spark, [(url,) for url in urls], "url string"), rules, model
    )


def test_model_classifies_unseen_urls_without_udfs_or_shuffles(spark, model):
    classified_df = classify_urls(
        create_dataframe(spark, _generate_labelled_urls(1, 400), LABELLED_URL_SCHEMA),
        [],
        model,
    )
    rows = classified_df.collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 0.98 * len(
        rows
    )
    assert all(0 <= row.score <= 1 and row.rule is None for row in rows)
    assert not re.search(
        "Python|Arrow|UDF|hashpartitioning", get_physical_plan(classified_df)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    expected = {
        "http://A.Example.NET/en/x?y=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "x://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?a/b": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/#/x": ("internet", "/", None),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/"),
        "http://example.com/de": ("example.com", "/de", None),
        "a?b://É.ORG/fr/\nc://d.net/": ("É.org", "/fr/\nc://d.net/", "org/fr/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdict_by_rule = {rule.name: rule.verdict for rule in SITE_RULES}
    rows = _classify_urls(spark, model, expected).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.score >= 0.5 else ALLOW
        )


def test_first_rule_takes_precedence_when_lengths_tie(spark, model):
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "example", "/b/")]
    for ordered_rules in (rules, rules[::-1]):
        row = _classify_urls(
            spark, model, ["http://a.example/b/"], ordered_rules
        ).first()
        assert row.verdict == ordered_rules[0].verdict


def test_handles_long_duplicate_urls_and_conflicting_columns(spark, model):
    urls_df = create_dataframe(
        spark, [("http://a.example/" + "é1/" * 50_000,)] * 2, "url string"
    )
    baseline_df = classify_urls(urls_df, [], model)
    conflicting_df = classify_urls(with_conflicting_columns(urls_df), [], model)
    assert list(to_multiset(baseline_df.collect()).values()) == [2]
    assert (
        conflicting_df.select(*baseline_df.columns).collect() == baseline_df.collect()
    )
    assert (
        conflicting_df.first()["query"]
        == conflicting_df.first()["odd.name"]
        == "theirs"
    )


@pytest.mark.parametrize(
    "rows, verdict", [([], ALLOW), ([("http://a.example/", True)], BLOCK)]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, rows, verdict):
    model = train_url_model(create_dataframe(spark, rows, LABELLED_URL_SCHEMA))
    assert (
        _classify_urls(spark, model, ["http://b.example/"]).first().verdict == verdict
    )
    assert _classify_urls(spark, model, []).collect() == []


def test_weak_labels_match_only_whole_words_in_host(spark):
    urls = [
        "http://Big-BETS.example/",
        "http://alphabets.example/",
        "http://a.example/bets",
        None,
    ]
    labelled_df = label_by_host_terms(
        create_dataframe(spark, [(url,) for url in urls], "url string"), ["bets"]
    )
    assert [row.blocked for row in labelled_df.collect()] == [True, False, False, False]
