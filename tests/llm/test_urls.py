"""Tests for URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pytest

from tallyhouse.llm.jobs import URL_RULES, label_page_outcomes, url_verdicts
from tallyhouse.llm.urls import compute_host_reputation, classify_urls
from tests.llm.support import create_df
from tests.support.tables import rows

RULES_SCHEMA = "rule string, verdict string"
OUTCOMES_SCHEMA = "url string, bad boolean"

# (url, host, path, rule, verdict)
URL_VERDICT_CASES = [
    (
        "https://WWW.Example.org/es/1?x=/y#z",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
    ("http://É.example.COM/de/\n", "É.example.com", "/de/\n", "com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    (f"x://{'a.' * 20_000}com/fr/", f"{'a.' * 20_000}com", "/fr/", "com/fr/", "allow"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(host, bad_count, good_count):
    return [
        (f"https://{host}/", is_bad)
        for is_bad in [True] * bad_count + [False] * good_count
    ]


def test_longest_matching_rule_takes_precedence(spark):
    rules_df = create_df(
        spark,
        RULES_SCHEMA,
        [
            *URL_RULES.items(),
            ("tie.test/", "allow"),
            ("tie.test/", "block"),
            (None, "block"),
        ],
    )
    urls_df = create_df(
        spark,
        "_host int, url string, host int",
        [(index, case[0], 7) for index, case in enumerate(URL_VERDICT_CASES)],
    )
    classified_df = classify_urls(
        urls_df, rules_df, create_df(spark, OUTCOMES_SCHEMA, [])
    )
    assert [
        row[1:]
        for row in rows(
            classified_df, "_host", "url", "host", "path", "rule", "verdict"
        )
    ] == URL_VERDICT_CASES


def test_reputation_requires_evidence_and_propagates_within_registered_domain(
    scattered,
):
    outcomes = [
        *(
            page
            for site in range(40)
            for subdomain in "abc"
            for page in pages(f"{subdomain}.site{site}.co.uk", 1, 19)
        ),
        *(
            page
            for subdomain in "abcdef"
            for page in pages(f"{subdomain}.spam.co.uk", 19, 1)
        ),
        *pages("unlucky.site0.co.uk", 1, 0),
        *pages("10.0.0.1", 300, 0),
        (None, None),
    ]
    expected = {
        "a.spam.co.uk": "block",
        "b.spam.co.uk": "allow",
        "user@new.spam.co.uk.:8080": "block",
        "unlucky.site0.co.uk": "allow",
        "new.co.uk": "allow",
        "10.0.0.1": "block",
    }
    urls_df = create_df(
        scattered, "url string", [(f"https://{host}/",) for host in expected]
    )
    rules_df = create_df(scattered, RULES_SCHEMA, [("b.spam.co.uk/", "allow")])
    assert (
        dict(
            rows(
                classify_urls(
                    urls_df, rules_df, create_df(scattered, OUTCOMES_SCHEMA, outcomes)
                ),
                "host",
                "verdict",
            )
        )
        == expected
    )


def test_shrinkage_reduces_error_and_lower_bound_covers_true_rates(spark):
    rng = np.random.default_rng(3)
    domain_rates = np.repeat(rng.beta(2, 4, 60), 10)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    bad_counts = rng.binomial(8, true_rates)
    outcomes = [
        page
        for index, count in enumerate(bad_counts)
        for page in pages(f"h{index:03d}.d{index // 10}.test", count, 8 - count)
    ]
    estimated_rates, lower_bounds = np.array(
        [
            row[2:]
            for row in rows(
                compute_host_reputation(create_df(spark, OUTCOMES_SCHEMA, outcomes))
            )
        ]
    ).T
    assert ((estimated_rates - true_rates) ** 2).mean() < 0.5 * (
        (bad_counts / 8 - true_rates) ** 2
    ).mean()
    assert (lower_bounds <= true_rates).mean() >= 0.95 and lower_bounds.max() > 0.4


def test_accepts_empty_tables_and_rejects_unknown_verdicts(spark):
    empty_df = create_df(spark, OUTCOMES_SCHEMA, [])
    assert (
        rows(classify_urls(empty_df, create_df(spark, RULES_SCHEMA, []), empty_df))
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            empty_df, create_df(spark, RULES_SCHEMA, [("org/", "maybe")]), empty_df
        )


def test_page_outcomes_use_only_visible_text(spark):
    words = " ".join(f"w{index}" for index in range(60))
    page_rows = [
        ("a", f"<p>{words}</p>"),
        ("b", f"<script>{words}</script><!-- {words} -->thin"),
        ("c", None),
    ]
    assert rows(
        label_page_outcomes(create_df(spark, "url string, html string", page_rows))
    ) == [("a", False), ("b", True)]


def test_url_verdicts_job_classifies_every_page(spark, sample):
    classified_rows = rows(
        url_verdicts(spark, sample), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[:1] for row in classified_rows] == rows(
        spark.read.parquet(f"{sample}/pages.parquet"), "page_id"
    )
    for _, host, path, rule, verdict in classified_rows:
        domains = [
            ".".join(host.split(".")[start:]) for start in range(host.count(".") + 1)
        ]
        matching_rules = [
            prefix
            for prefix in URL_RULES
            if any(f"{domain}{path}".startswith(prefix) for domain in domains)
        ]
        assert rule == max(
            matching_rules, key=len, default=None
        ) and verdict == URL_RULES.get(rule, "allow")
