"""URL allowlist and blocklist filtering without joining the corpus to the rules.

Each URL is expanded into the keys of all rules that could match it. These keys, across the whole corpus,
form the universe of a Bloom filter cascade, so every task can test membership with no false positives.
"""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from graphweft.functions.sql_text import ascii_lower, quoted
from graphweft.llm.bloom_cascade import (
    CascadeTooLargeError,
    cascade_contains,
    build_cascade,
)
from graphweft.llm.urls import url_host, url_path
from graphweft.plans.frames import aggregate, skew_join

VERDICTS = ("allow", "block")
_RULE_KEY_EXPR = "concat(verdict, ' ', rule)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    bits_per_key: int = 12,
    max_cascade_bytes: int = 64 << 20,
) -> DataFrame:
    """Apply (verdict, host, path) rules to (page_id, url) rows and return (page_id, host, path, rule, verdict).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A rule's path
    must be empty, null or start with a slash. The longest rule takes precedence, then the longer host,
    then `block`. Unmatched URLs, including nulls, get a null rule and the `default` verdict. A malformed
    rule fails the job. If the cascade would exceed `max_cascade_bytes`, this warns and falls back to a
    join that gives the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    rules = _validate_rules(rules)
    rule_keys = rules.selectExpr(f"{_RULE_KEY_EXPR} AS key")
    urls = pages.selectExpr(
        "page_id", f"{url_host('url')} AS host", f"{url_path('url')} AS path"
    )
    urls_with_candidates = urls.withColumn(
        "candidates", expr(_candidate_rules_expr(rules))
    )
    universe = urls_with_candidates.selectExpr("explode(candidates.key) AS key")
    try:
        cascade = build_cascade(rule_keys, universe, bits_per_key, max_cascade_bytes)
    except CascadeTooLargeError:
        warnings.warn(
            f"The cascade exceeds {max_cascade_bytes} bytes, so a join takes its place.",
            stacklevel=2,
        )
        with_best_rule = skew_join(
            urls,
            _find_best_rule_by_join(urls_with_candidates, rule_keys),
            ["host", "path"],
            "left",
        )
    else:
        flagged = urls_with_candidates.withColumn(
            "is_listed", cascade_contains(cascade, col("candidates.key"))
        )
        with_best_rule = flagged.withColumn(
            "best", expr("array_max(filter(candidates, (c, i) -> is_listed[i]))")
        )
    verdict_expr = f"coalesce(best.verdict, {quoted(default)})"
    return with_best_rule.selectExpr(
        "page_id", "host", "path", "best.rule AS rule", f"{verdict_expr} AS verdict"
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    is_valid_expr = f"verdict IN ({quoted(*VERDICTS)}) AND host RLIKE '^[^/]+$' AND path RLIKE '^(/|$)'"
    error_expr = (
        "raise_error(concat_ws(' ', 'Malformed URL rule:', verdict, host, path))"
    )
    return rules.selectExpr(
        "verdict", f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path"
    ).selectExpr("*", f"if({is_valid_expr}, concat(host, path), {error_expr}) AS rule")


def _candidate_rules_expr(rules: DataFrame) -> str:
    """Return a SQL expression for the candidate rules of (host, path), as structs that sort by precedence.

    Candidates are limited to the host label counts and path lengths that occur in `rules`.
    """
    distinct_sizes = rules.selectExpr(
        "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
    ).first()
    label_counts, path_lengths = (
        f"CAST(array({', '.join(map(str, sorted(sizes)))}) AS ARRAY<INT>)"
        for sizes in distinct_sizes
    )
    domains = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    prefixes = f"transform(filter({path_lengths}, n -> n <= length(path)), n -> concat(domain, left(path, n)))"
    candidate = f"struct(length(rule) AS size, length(domain) AS host_size, verdict, rule, {_RULE_KEY_EXPR} AS key)"
    rule_candidates = f"transform(array({quoted(*VERDICTS)}), verdict -> {candidate})"
    fields = "size INT, host_size INT, verdict STRING, rule STRING, key STRING"
    all_candidates = f"flatten(transform({domains}, domain -> flatten(transform({prefixes}, rule -> {rule_candidates}))))"
    return f"CAST({all_candidates} AS ARRAY<STRUCT<{fields}>>)"


def _find_best_rule_by_join(
    urls_with_candidates: DataFrame, rule_keys: DataFrame
) -> DataFrame:
    candidates = urls_with_candidates.selectExpr(
        "host", "path", "explode(candidates) AS best"
    ).selectExpr("*", "best.key")
    return aggregate(
        candidates.join(rule_keys, "key", "left_semi"),
        ["host", "path"],
        "max(best) AS best",
    )
