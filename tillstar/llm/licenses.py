"""Detect licence statements with ordered signature rules, using only built-in column functions.

Each text is tokenized into lower-case words and tested against the signatures whose keyword it
contains. If any match, the words are prefixed with their index, `` 0:the 1:mit 2:license``, so that
each regex match includes its position. All processing is done per row in a single scan.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    ascii_lower,
    null_to_empty,
    wrap_input_columns,
    restore_input_columns,
)
from tillstar.llm.license_signatures import SIGNATURES, Evidence, Signature

# A word is a run of ASCII letters, digits and non-ASCII characters.
# Java tests the ranges in order, so the most common one comes first.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
# Number of matches on each side to check for overlaps. If that could miss one, all are checked.
_NEIGHBOURS = 64
# Many patterns require this stem, so checking for it once avoids most keyword searches.
_LICENSE_STEM = "licen"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    signatures: Sequence[Signature] = SIGNATURES,
) -> DataFrame:
    """Annotate each row with the licence statements found in its full ``text``.

    ``detections`` lists the unsuppressed matches of ``signatures``. A match is suppressed if it
    overlaps one with stronger evidence or is contained in one with equal evidence; ties on the
    same span go to the earlier signature. ``mentions`` lists every occurrence of ``phrases`` (a
    mapping of plain lower-case phrases to labels), which are never suppressed. Both lists are in
    text order and contain ``label``, ``first_word``, ``last_word`` (zero-based) and ``confidence``.
    Also adds ``n_words``, the sorted distinct ``labels`` from both lists, and their maximum
    confidence as ``score``.

    Null text is treated as empty: no words, no labels and a score of 0. Duplicate rows get the
    same result. Other columns are preserved unless an output column has the same name. Empty
    input produces empty output.
    """
    phrase_signatures = [
        Signature(label, Evidence.HINT, max(phrase.split(), key=len), phrase)
        for phrase, label in (phrases or {}).items()
    ]
    has_match = F.array_size(F.concat("phrases", "rules")) > 0
    scanned = (
        wrap_input_columns(docs, null_to_empty("text"))
        .withColumn(
            "split", F.regexp_extract_all(ascii_lower("text"), F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("spaced", F.concat_ws(" ", F.lit(""), "split"))
        .withColumns(
            {
                "phrases": _prefilter_signatures(phrase_signatures),
                "rules": _prefilter_signatures(signatures),
            }
        )
        .withColumn("words", F.when(has_match, _number_words("split")))
        .withColumns(
            {"mentions": _find_matches("phrases"), "matches": _find_matches("rules")}
        )
        .withColumn(
            "detections", _drop_suppressed_matches(F.col("matches"), signatures)
        )
    )
    all_matches = F.concat("mentions", "detections")
    return restore_input_columns(
        scanned,
        {
            "n_words": F.array_size("split").cast("long"),
            "mentions": F.transform("mentions", _to_detection),
            "detections": F.transform("detections", _to_detection),
            "labels": F.sort_array(F.array_distinct(all_matches["label"])),
            "score": F.ifnull(
                _confidence(F.array_max(all_matches["evidence"])), F.lit(0.0)
            ),
        },
    )


def _number_words(words_column: str) -> Column:
    numbered = F.transform(
        words_column, lambda word, i: F.concat(F.lit(" "), i, F.lit(":"), word)
    )
    return F.array_join(numbered, "")


def _prefilter_signatures(signatures: Sequence[Signature]) -> Column:
    """Return the signatures of every keyword group with a match in the ``spaced`` column.

    Signatures that share a keyword are combined into one regex and tested in a single pass.
    """
    patterns = defaultdict(list)
    rules = defaultdict(list)
    for order, rule in enumerate(signatures):
        numbered_pattern = rule.pattern.replace(" ", r"(?: \d+:)")
        # The zero-width lookahead allows overlapping matches of the same signature.
        regex = rf" (?=(\d+:(?:{numbered_pattern}))(?![^ ]))"
        patterns[rule.keyword].append(rule.pattern)
        rules[rule.keyword].append(
            {
                "order": order,
                "label": rule.label,
                "evidence": int(rule.evidence),
                "regex": regex,
            }
        )
    keyword_groups = [
        {
            "keyword": keyword,
            "regex": f" (?:{'|'.join(branches)})(?![^ ])",
            "rules": rules[keyword],
        }
        for keyword, branches in patterns.items()
    ]
    stemless_keywords = {
        rule.keyword for rule in signatures if not rule.requires(_LICENSE_STEM)
    }
    all_groups, stemless_groups = (
        F.from_json(
            F.lit(json.dumps(groups)),
            "array<struct<keyword: string, regex: string, "
            "rules: array<struct<order: int, label: string, evidence: int, regex: string>>>>",
        )
        for groups in (
            keyword_groups,
            [
                group
                for group in keyword_groups
                if group["keyword"] in stemless_keywords
            ],
        )
    )
    matching_groups = F.filter(
        F.when(F.col("spaced").contains(_LICENSE_STEM), all_groups).otherwise(
            stemless_groups
        ),
        lambda group: F.contains("spaced", group["keyword"])
        & F.rlike("spaced", group["regex"]),
    )
    return F.flatten(matching_groups["rules"])


def _find_matches(rules: str) -> Column:
    """Find all matches in the ``words`` column for the signatures in column ``rules``."""

    def find_rule_matches(rule: Column) -> Column:
        def parse_word_index(word: Column) -> Column:
            return F.substring_index(word, ":", 1).cast("long")

        return F.transform(
            F.regexp_extract_all("words", rule["regex"], 1),
            lambda match: F.struct(
                parse_word_index(match).alias("first_word"),
                parse_word_index(F.substring_index(match, " ", -1)).alias("last_word"),
                *[rule[name].alias(name) for name in ("order", "evidence", "label")],
            ),
        )

    matches = F.sort_array(F.flatten(F.transform(rules, find_rule_matches)))
    return F.when(F.col("words").isNotNull(), matches).otherwise(F.array())


def _drop_suppressed_matches(
    matches: Column, signatures: Sequence[Signature]
) -> Column:
    """Filter out matches suppressed by another match. ``matches`` must be sorted."""
    max_span = max((rule.pattern.count(" ") for rule in signatures), default=0)

    def is_unsuppressed(match: Column, i: Column) -> Column:
        left_start = F.get(matches, i - _NEIGHBOURS)["first_word"]
        right_start = F.get(matches, i + _NEIGHBOURS)["first_word"]
        needs_full_scan = (left_start + max_span >= match.first_word) | (
            right_start <= match.last_word
        )
        window = F.slice(
            matches, F.greatest(i - _NEIGHBOURS, F.lit(0)) + 1, 2 * _NEIGHBOURS + 1
        )
        candidates = F.when(needs_full_scan, matches).otherwise(window)
        return ~F.exists(candidates, lambda other: _suppresses(other, match))

    return F.filter(matches, is_unsuppressed)


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other.first_word <= match.last_word) & (
        other.last_word >= match.first_word
    )
    contains = (other.first_word <= match.first_word) & (
        other.last_word >= match.last_word
    )
    is_longer = other.last_word - other.first_word > match.last_word - match.first_word
    return (overlaps & (other.evidence > match.evidence)) | (
        contains
        & (other.evidence == match.evidence)
        & (is_longer | (other.order < match.order))
    )


def _confidence(evidence: Column) -> Column:
    return evidence / float(max(Evidence))


def _to_detection(match: Column) -> Column:
    fields = [match[name].alias(name) for name in ("label", "first_word", "last_word")]
    return F.struct(*fields, _confidence(match.evidence).alias("confidence"))
