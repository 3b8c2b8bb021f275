"""Tests for URL rule matching with Bloom filter cascades. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import count_rows_by, make_df, read, run_sql, table, write_tables
from windrow.llm import jobs, jobs_sql
from windrow.llm.bloom import BloomCascade
from windrow.llm.url_filter import classify_urls

CASES = [
    (
        "https://A.Example.NET/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/#top", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://É.net/a\nb", "É.net", "/a\nb", "net/", "block"),
    ("http://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
    (":///net/", "", "/net/", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_parses_and_classifies_example_urls(spark, tmp_path):
    pages = [(None, url, None) for url, *_ in CASES]
    verdicts_df = jobs.url_verdicts(spark, write_tables(tmp_path, pages=pages))
    assert count_rows_by(verdicts_df, "host", "path", "rule", "verdict") == Counter(
        case[1:] for case in CASES
    )
    assert_same_rows(
        verdicts_df, run_sql(jobs_sql.URL_VERDICTS, pages=table("pages", pages))
    )


def test_job_matches_reference_sql_without_joins_shuffles_or_python_udfs(
    spark, fleet_dir
):
    verdicts_df = jobs.url_verdicts(spark, fleet_dir)
    assert_same_rows(
        verdicts_df, run_sql(jobs_sql.URL_VERDICTS, pages=read(fleet_dir, "pages"))
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|Python|Arrow", plan)


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    all_keys_df = spark.range(60_000).select(
        F.col("id").cast("string").alias("key"), "id"
    )
    is_member = F.col("id") % 20 == 0
    cascade = BloomCascade.build(all_keys_df.where(is_member), all_keys_df, 60_000)
    assert len(cascade.levels) >= 3
    assert (
        all_keys_df.where(
            cascade.levels[0].might_contain(F.col("key")) != is_member
        ).count()
        > 0
    )
    assert all_keys_df.where(cascade.contains(F.col("key")) != is_member).count() == 0


@pytest.mark.parametrize("max_cascade_bytes", [1 << 20, 300])
def test_classification_with_many_rules_matches_brute_force(spark, max_cascade_bytes):
    rng = random.Random(0)

    def generate_url_parts(min_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(min_labels, max_segments)))
        return host, "".join(
            rng.choices(["/x", "/y", "/z"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_url_parts(2, 3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [generate_url_parts(1, 4) for _ in range(2000)]

    def brute_force_classify(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    pages_df = make_df(
        spark, [(1, f"http://{host}{path}", None) for host, path in url_parts], "pages"
    )
    invalid_rules = [
        (None, "/", "allow"),
        ("a", "x", "allow"),
        ("a", "", None),
        ("a/x", "", "allow"),
    ]
    verdicts_df = classify_urls(
        pages_df,
        make_df(spark, rules + invalid_rules, "rules"),
        "block",
        max_cascade_bytes,
    )
    expected = Counter(brute_force_classify(*parts) for parts in url_parts)
    assert count_rows_by(verdicts_df, "host", "path", "rule", "verdict") == expected


def test_handles_empty_inputs(spark):
    page = (1, "http://a.net/", None)
    rule = ("net", None, "block")
    assert (
        classify_urls(
            make_df(spark, [], "pages"), make_df(spark, [rule], "rules")
        ).count()
        == 0
    )
    unmatched_df = classify_urls(
        make_df(spark, [page], "pages"), make_df(spark, [], "rules")
    )
    assert count_rows_by(unmatched_df, "rule", "verdict") == {(None, "allow"): 1}
