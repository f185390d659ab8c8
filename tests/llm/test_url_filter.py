"""Tests for URL filter rules against plain string matching. All inline URLs are synthetic."""

from random import Random

import pytest

from spendlake.llm import queries
from spendlake.llm.url_filter import apply_url_rules
from spendlake.specs import spec_sql
from tests.support import assert_matches_sql, assert_rows, get_final_plan, make_df

PAGES = "url string, host int, site int, _found int"
RULES = "host string, path string, verdict string"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]


def test_sample_matches_sql_spec_without_python_udfs_or_nested_loop_joins(
    spark, sample_dir
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, sample_dir, spec_sql("url_verdicts"))
    assert not any(
        operator in get_final_plan(verdicts_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_crawl_policy_handles_edge_case_urls(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "https://WWW.Example.com/en/A?b#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?next=http://a.net/es/", "example.com", "", None, "allow"),
        ("://É.net/es/\n", "É.net", "/es/\n", "net/es/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.com/en/", "http://")
        ],
    ]
    pages_df = make_df(spark, PAGES, [case[:1] for case in cases])
    rules_df = make_df(spark, RULES, queries.URL_RULES)
    assert_rows(apply_url_rules(pages_df, rules_df).select(*RESULT_COLUMNS), cases)
    assert_rows(apply_url_rules(pages_df.limit(0), rules_df), [])
    assert_rows(
        apply_url_rules(pages_df, rules_df.limit(0), "block").select(*RESULT_COLUMNS),
        [(*case[:3], None, "block") for case in cases],
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_ignores_prefix_collisions_and_applies_longest_matching_rule(spark):
    rng = Random(18)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(500)):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("a", "/", None)]
    verdicts_df = apply_url_rules(
        make_df(spark, PAGES, [row[:1] for row in expected]),
        make_df(spark, RULES, rules + invalid_rules),
        prefix_bytes=1,
    )
    assert_rows(verdicts_df.select(*RESULT_COLUMNS), expected)
