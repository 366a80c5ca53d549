"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is the fraction of a host's labelled pages that are bad. It is shrunk toward the rate of its
registered domain, which in turn is shrunk toward that of its public suffix, using beta-binomial priors whose
strengths are estimated from the data. A host is blocked only if the lower bound on its rate is too high.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    materialize_lookup_table,
    unused_column_name,
    text_or_empty,
)
from tallyhouse.plans.frames import skew_join
from tallyhouse.plans.scratch import materialize_with_metric

# Common two-label public suffixes. Pass the Public Suffix List's entries for full coverage.
PUBLIC_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "co.jp",
        "ne.jp",
        "co.kr",
        "co.in",
        "com.cn",
        "com.tw",
        "com.br",
        "com.ar",
        "com.mx",
        "com.tr",
    ),
)
# Minimum and maximum prior strength, as a pseudo-count of pages.
PRIOR_STRENGTH_RANGE = (1.0, 1000.0)
# Cap on the weight, in pages, of any one host, domain or suffix when estimating the prior strength.
FULL_WEIGHT_PAGES = 30

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return F.translate(
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 2)


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered `domain` and the public `suffix`. An IP address is treated as its own domain."""
    hostname = F.col("name")
    suffix_depth = F.lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        suffix_depth = F.when(
            F.substring_index(hostname, ".", -depth).isin(*public_suffixes), depth
        ).otherwise(suffix_depth)
    domain, suffix = (
        F.call_function("substring_index", hostname, F.lit("."), -depth)
        for depth in (suffix_depth + 1, suffix_depth)
    )
    is_ip_address = hostname.rlike(_IP_ADDRESS)
    return (
        hosts.withColumn(
            "name",
            F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?$", ""),
        )
        .withColumn("domain", F.when(is_ip_address, hostname).otherwise(domain))
        .withColumn("suffix", F.when(is_ip_address, "").otherwise(suffix))
        .drop("name")
    )


def _shrink_toward_parent(groups: DataFrame) -> DataFrame:
    """Compute each group's posterior from its parent's posterior, Beta(`alpha`, `mass` - `alpha`).

    The prior mean is the parent's mean excluding the group's own pages, to avoid double counting. The
    prior strength is 1 / rho - 1, where rho is the intraclass correlation between pages in the same group.
    """
    pages = F.col("pages")
    bad = F.col("bad")
    mean = F.col("mean")
    cross_products = (
        (bad - pages * mean) ** 2 - bad * (1 - mean) ** 2 - (pages - bad) * mean**2
    )
    weight = F.when(pages > 1, F.least(pages - 1, F.lit(FULL_WEIGHT_PAGES)))
    groups, (covariance, variance) = materialize_with_metric(
        groups.withColumn("mean", (F.col("alpha") - bad) / (F.col("mass") - pages)),
        F.array(
            F.sum(weight * F.try_divide(cross_products, pages * (pages - 1.0))),
            F.sum(weight * mean * (1 - mean)),
        ),
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    strength = (
        min(max(variance / covariance - 1, min_strength), max_strength)
        if (covariance or 0) > 0
        else max_strength
    )
    return groups.withColumns(
        {"alpha": strength * mean + bad, "mass": strength + pages}
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return (host, labelled_pages, bad_rate, bad_rate_bound) for each host in `outcomes` (url, bad).

    Rows with a null `bad` are unlabelled, and a host with no labels inherits its domain's rate. `bad_rate` is
    the posterior mean. `bad_rate_bound` is a lower bound that holds with posterior probability of at least
    `confidence`, using the tighter of Cantelli's inequality and the beta distribution's sub-Gaussian bound.
    """
    is_bad = F.col("bad").cast("boolean")
    by_host = outcomes.groupBy(url_host("url").alias("host"))
    host_counts = by_host.agg(
        F.count(is_bad).alias("pages"), F.count_if(is_bad).alias("bad")
    )
    totals = F.array(*[F.coalesce(F.sum(name), F.lit(0)) for name in ("pages", "bad")])
    hosts, (n_pages, n_bad) = materialize_with_metric(
        _with_domain_and_suffix(host_counts, public_suffixes), totals
    )

    def sum_counts_by(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )

    def compute_posteriors(
        parents: DataFrame, children: DataFrame, *join_keys: str
    ) -> DataFrame:
        return _shrink_toward_parent(
            skew_join(children, parents.select(*join_keys, "alpha", "mass"), join_keys)
        )

    suffixes = _shrink_toward_parent(
        sum_counts_by("suffix").withColumns(
            {"alpha": F.lit(n_bad + 1.0), "mass": F.lit(n_pages + 2.0)}
        )
    )
    domains = compute_posteriors(suffixes, sum_counts_by("suffix", "domain"), "suffix")
    rate = F.col("alpha") / F.col("mass")
    tail_prob = 1 - confidence
    margin_factor = F.least(
        rate * (1 - rate) * confidence / tail_prob, F.lit(-math.log(tail_prob) / 2)
    )
    lower_bound = F.greatest(
        rate - F.sqrt(F.abs(margin_factor) / (F.col("mass") + 1)), F.lit(0.0)
    )
    return compute_posteriors(domains, hosts, "suffix", "domain").select(
        "host",
        F.col("pages").alias("labelled_pages"),
        rate.alias("bad_rate"),
        lower_bound.alias("bad_rate_bound"),
    )


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (host, rules) with the rules for each host and its parent domains, highest precedence first."""
    host = F.col("rule_host")
    path = F.col("rule_path")
    parsed_rules = rules.select(
        "rule", "verdict", F.concat(F.lit("://"), "rule").alias("url")
    ).dropna()
    parsed_rules, (max_depth, n_invalid_verdicts) = materialize_with_metric(
        parsed_rules.withColumns(
            {"rule_host": url_host("url"), "rule_path": url_path("url")}
        ),
        F.array(
            F.max(F.size(F.split(host, r"\."))),
            F.count_if(~F.col("verdict").isin("allow", "block")),
        ),
    )
    if n_invalid_verdicts:
        raise ValueError("The verdict of a rule must be allow or block.")
    host_suffixes = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, (max_depth or 1) + 1)
    ]
    precedence = [
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
    ]
    return (
        hosts.select(
            "host",
            F.explode(F.array_distinct(F.array(*host_suffixes))).alias("rule_host"),
        )
        .join(parsed_rules, "rule_host")
        .groupBy("host")
        .agg(
            F.sort_array(
                F.collect_set(F.struct(*precedence, "verdict", "rule", path)), asc=False
            ).alias("rules")
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, the deciding `rule`, the `verdict` (allow or block) and the host's reputation to each `url`.

    `rules` has rows such as ("example.org/es/", "block") in `rule` and `verdict`. A rule fits its host and all
    subdomains if the path starts with the rule's. The longest wins; on a tie the one with the longer host, then
    block. Without a rule, a URL is blocked if its host's `bad_rate_bound` exceeds `max_bad_rate`, as learned from
    the labelled `outcomes` (url, bad).

    A null URL or one without `://` has an empty host and path, and is judged like any other host. Rules with
    a null are ignored. Every page is judged and every outcome counts, repeated ones too. An empty table of pages
    stays empty, and without outcomes only rules block. Other columns are kept, unless they have the name of a result.
    """
    unlabelled = pages.select("url", F.lit(None).alias("bad"))
    reputation = compute_host_reputation(
        outcomes.select("url", "bad").unionByName(unlabelled),
        confidence,
        public_suffixes,
    )
    join_key = unused_column_name(pages, "host")
    host_info_col = unused_column_name(pages, "standing")
    host_lookup = reputation.join(
        _collect_rules_by_host(reputation, rules), "host", "left"
    ).select(
        F.col("host").alias(join_key),
        F.struct("rules", "bad_rate", "bad_rate_bound").alias(host_info_col),
    )
    host_info = F.col(host_info_col)
    matched_rule = F.get(
        F.filter(
            host_info["rules"], lambda r: F.col("path").startswith(r["rule_path"])
        ),
        0,
    )
    fallback_verdict = F.when(
        host_info["bad_rate_bound"] > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .join(
            materialize_lookup_table(host_lookup),
            F.col("host") == F.col(join_key),
            "left",
        )
        .withColumns(
            {
                "rule": matched_rule["rule"],
                "verdict": F.coalesce(matched_rule["verdict"], fallback_verdict),
            }
        )
        .withColumns({name: host_info[name] for name in ("bad_rate", "bad_rate_bound")})
        .drop(join_key, host_info_col)
    )
