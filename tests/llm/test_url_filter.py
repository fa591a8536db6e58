"""Tests for URL filtering. All hosts and rules are synthetic."""

from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_matches_reference_sql, assert_same_rows, get_query_plan
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tillhouse.sources.literals import literal_dataframe

LONG_HOST = "a." * 5000 + "example.org"
LONG_PATH = "/es/" + "x/" * 50_000
CASES = [
    (
        "https://WWW.Example.ORG/en/1291?x=/es/",
        "www.example.org",
        "/en/1291",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2#/en/1", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?u=http://a.com/de/", "example.org", "", None, "allow"),
    ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
    ("http://É..com/de/", "É..com", "/de/", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://a.com./de/", "a.com.", "/de/", None, "allow"),
    (
        f"http://{LONG_HOST}{LONG_PATH}",
        LONG_HOST,
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    *[(url, "", "", None, "allow") for url in ("a.com/de/", "", None, None)],
]


def test_url_verdicts_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        url_verdicts(spark, corpus_dir), "url_verdicts", corpus_dir
    )


def test_handles_edge_case_urls(spark):
    pages_df = with_conflicting_columns(
        literal_dataframe(spark, [case[:1] for case in CASES], "url string"),
        "stem",
        "row",
        "host",
    )
    rules_df = literal_dataframe(spark, URL_RULES, RULE_SCHEMA)
    rows = apply_url_rules(pages_df, rules_df).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows], CASES
    )
    assert_conflicting_columns_preserved(rows, "stem", "row")
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    assert {
        row.verdict
        for row in apply_url_rules(
            pages_df, rules_df.limit(0), default="block"
        ).collect()
    } == {"block"}


def test_matches_brute_force_with_prefix_collisions_ties_and_host_skew(cluster_spark):
    rng = Random(1)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "cc", "d"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    host_paths = [generate_host_path() for _ in range(1200)] + [
        ("d.a", f"/x{n}") for n in range(700)
    ]

    def compute_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            best_match and best_match[0] + best_match[1],
            best_match[2] if best_match else "allow",
        )

    pages_df = literal_dataframe(
        cluster_spark,
        [(f"http://{host}{path}",) for host, path in host_paths],
        "url string",
    )
    incomplete_rules = [(None, "/", "block"), ("a", "/", None), ("", None, "block")]
    result_df = apply_url_rules(
        pages_df,
        literal_dataframe(cluster_spark, rules * 2 + incomplete_rules, RULE_SCHEMA),
        prefix_bytes=1,
    )
    assert_same_rows(
        result_df.drop("url"),
        [compute_expected_row(*host_path) for host_path in host_paths],
    )
    assert "NestedLoop" not in get_query_plan(result_df)


def test_rejects_unknown_verdict(spark):
    pages_df = literal_dataframe(spark, [("http://a/",)], "url string")
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(
            pages_df, literal_dataframe(spark, [("a", "/", "deny")], RULE_SCHEMA)
        )
