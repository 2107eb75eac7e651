"""Tests for the Bloom filter cascade and rule-based URL filtering."""

import pytest
from pyspark.sql.functions import array

from graphweft.llm import queries, queries_sql
from graphweft.llm.bloom_cascade import cascade_contains, build_cascade
from graphweft.llm.url_filter import filter_urls
from tests.llm import brute_force
from tests.support import assert_rows, plan_text, table

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"
URLS_SCHEMA = "page_id BIGINT, url STRING"


def test_query_matches_sql_without_join_or_shuffle(spark, corpus_dir):
    result = queries.url_verdicts(spark, corpus_dir)
    assert "Join" not in plan_text(result) and "Exchange" not in plan_text(result)
    assert_rows(result, brute_force.sql_rows(corpus_dir, queries_sql.URL_VERDICTS))


def test_query_matches_python_reference(spark, corpus_dir, pages):
    expected = []
    for page in pages:
        host, slash, rest = (
            (page["url"] or "")
            .partition("://")[2]
            .split("#")[0]
            .split("?")[0]
            .partition("/")
        )
        host, path = host.encode().lower().decode(), slash + rest
        matching_rules = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match))
    assert_rows(queries.url_verdicts(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_join_fallback_for_oversized_rule_lists_matches_cascade(
    spark, cluttered, corpus_dir, max_bytes, recwarn
):
    result = filter_urls(
        cluttered("pages"),
        table(spark, RULES_SCHEMA, queries.URL_RULES),
        max_cascade_bytes=max_bytes,
    )
    assert any(
        "a join takes its place" in str(warning.message) for warning in recwarn
    ) == (max_bytes == 0)
    assert_rows(result, brute_force.sql_rows(corpus_dir, queries_sql.URL_VERDICTS))


def test_cascade_membership_is_exact_despite_high_false_positive_rate(spark):
    universe_df = spark.range(20_000).selectExpr("id", "concat('key-', id) AS key")
    levels = build_cascade(
        universe_df.where("id % 50 = 0"), universe_df, bits_per_key=4
    )
    assert len(levels) > 3
    members_df = universe_df.where(cascade_contains(levels, array("key"))[0]).select(
        "id"
    )
    assert_rows(members_df, [(n,) for n in range(0, 20_000, 50)])


def test_rule_precedence_and_default_verdict(spark):
    rules = [
        ("allow", "A.Test", None),
        ("block", "test", "/ab/"),
        ("allow", "b.test", "/a"),
        ("allow", "c.test", "/"),
        ("block", "c.test", "/"),
        ("block", "c.test", "/"),
    ]
    cases = [
        ("http://x.a.test", "a.test", "allow"),
        ("http://a.test/ab/c", "test/ab/", "block"),
        ("http://b.test/ab/", "b.test/a", "allow"),
        ("http://c.test/", "c.test/", "block"),
        ("http://aa.test/", None, "block"),
        (None, None, "block"),
    ]
    urls_df = table(spark, URLS_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)])
    result = filter_urls(urls_df, table(spark, RULES_SCHEMA, rules), default="block")
    assert_rows(
        result.select("page_id", "rule", "verdict"),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_empty_rules_allow_all_and_malformed_rule_raises(spark):
    urls_df = table(spark, URLS_SCHEMA, [(1, "http://a.test/")])
    assert_rows(
        filter_urls(urls_df, table(spark, RULES_SCHEMA, [])),
        [(1, "a.test", "/", None, "allow")],
    )
    with pytest.raises(Exception, match="Malformed URL rule"):
        filter_urls(urls_df, table(spark, RULES_SCHEMA, [("deny", "test", "/")]))
