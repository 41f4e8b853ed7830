"""Check URL rules against hand-written cases, brute-force matching and reference SQL. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from courtline.llm.queries import url_verdicts
from courtline.llm.url_filter import apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    run_reference_sql,
    create_multi_file_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/a://b\nc", "com", "/de/a://b\nc", "com/de/", "block"),
    (
        "http://É.com/fr/" + "x" * 300_000,
        "É.com",
        "/fr/" + "x" * 300_000,
        "com/fr/",
        "allow",
    ),
    (
        "http://" + "a." * 50_000 + "com/de/",
        "a." * 50_000 + "com",
        "/de/",
        "com/de/",
        "block",
    ),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    *[
        (url, "", "", None, "allow")
        for url in ("example.org/es/", "://", "", None, None)
    ],
]


def test_typical_and_edge_case_urls_get_expected_verdicts(spark, tmp_path):
    create_multi_file_table(
        spark, [(None, case[0]) for case in CASES], PAGES
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        url_verdicts(spark, str(tmp_path)), [(None, *case[1:]) for case in CASES]
    )


def test_sample_data_matches_reference_sql(spark, larger_dir):
    assert_same_rows(
        url_verdicts(spark, larger_dir),
        run_reference_sql(larger_dir, "url_verdicts", "pages"),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_hash_prefix_collisions_do_not_affect_verdicts(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("courtline.llm.frames.MAX_BROADCAST_KEYS", broadcast_limit)
    rng = random.Random(1)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        return ".".join(
            rng.choices("abcd", k=rng.randint(1, max_length))
        ), "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(600)]

    def get_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    pages_df = create_multi_file_table(
        spark, [(0, f"http://{host}{path}") for host, path in url_parts], PAGES
    )
    rules_df = create_multi_file_table(
        spark,
        [*rules, (None, "/", "allow"), ("a", "/", None), ("", "", "allow")],
        RULES,
    )
    result_df = apply_url_rules(pages_df, rules_df, default="block", prefix_bytes=1)
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [get_expected_row(*parts) for parts in url_parts],
    )


def test_handles_empty_tables_and_conflicting_columns(spark):
    pages_df = create_multi_file_table(spark, [(1, "http://a.b")], PAGES)
    rules_df = create_multi_file_table(spark, [("B", None, "block")], RULES)
    result_df = apply_url_rules(
        with_conflicting_columns(pages_df, "Host", "verdict"), rules_df
    )
    assert_conflicting_columns_preserved(result_df)
    assert result_df.first().verdict == "block"
    assert apply_url_rules(pages_df, rules_df.limit(0)).first().verdict == "allow"
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
