"""Allow or block URLs by host and path, using only Spark SQL expressions and no join.

A Bloom filter cascade is built with all hosts and parent domains in the corpus as its universe, so
it identifies exactly which of them have rules. Only those are expanded into candidate rule keys,
with the path truncated to each length used by the rules. A second cascade identifies which
candidates are actual rules. Pages are never shuffled, so host skew adds no cost.

Cascades are sent to every task, so their size is limited. Rule sets that exceed the limit are
repeatedly split in half by hash until they fit. The resulting buckets are applied sequentially,
each to the materialized result of the previous one.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade, CascadeTooLarge
from halfstar.llm.tables import ascii_lower
from halfstar.sources.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Up to this many distinct path lengths, expanding all domains is cheaper than a domain cascade.
SMALL_PATH_LENGTH_COUNT = 3

# If a bucket still exceeds the size limit at this bucket count, further splitting will not help.
MAX_SALT_BUCKETS = 1 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) tuples. Read long lists from files."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(0, 1, 1, 1).select(
        F.inline(rules_array.cast(f"array<struct<{RULE_SCHEMA}>>"))
    )


def _split_host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _add_rule_keys(rules_df: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules_df.where(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        host.alias("domain"),
        F.concat(host, path).alias("key"),
        F.size(_split_host_labels(host)).alias("depth"),
        F.length(path).alias("length"),
    )


def _values_at_most(values: list[int], upper_bound: Column) -> Column:
    return F.filter(
        F.lit(values).cast("array<int>"), lambda value: value <= upper_bound
    )


def _candidate_domains(host: Column, depths: list[int]) -> Column:
    """Return the host and its parent domains, limited to the label counts in `depths`."""

    def domain_at_depth(depth: Column) -> Column:
        return F.array_join(F.slice(_split_host_labels(host), -depth, depth), ".")

    return F.transform(
        _values_at_most(depths, F.size(_split_host_labels(host))), domain_at_depth
    )


def _candidate_rule_keys(
    domains: Column, path: Column, path_lengths: list[int]
) -> Column:
    """Return all rule keys that could match, combining each domain with each path prefix."""

    def keys_for_domain(domain: Column) -> Column:
        prefix_lengths = _values_at_most(path_lengths, F.length(path))
        return F.transform(
            prefix_lengths, lambda length: F.concat(domain, F.left(path, length))
        )

    return F.flatten(F.transform(domains, keys_for_domain))


class _Share(NamedTuple):
    """A hash bucket containing the rule keys whose hash modulo `n_shares` equals `remainder`."""

    remainder: int = 0
    n_shares: int = 1

    def holds(self, key: str) -> Column:
        return F.isnotnull(key) & (
            F.pmod(F.xxhash64(key), F.lit(self.n_shares)) == self.remainder
        )

    def halves(self) -> list["_Share"]:
        return [
            _Share(self.remainder + offset, 2 * self.n_shares)
            for offset in (0, self.n_shares)
        ]


def _higher_priority_rule(best: Column, key: Column) -> Column:
    def priority(rule: Column) -> Column:
        return F.array(F.length(rule), F.length(F.substring_index(rule, "/", 1)))

    return F.when(priority(best) > priority(key), best).otherwise(key)


def _apply_rules(
    pages_df: DataFrame, keyed_rules_df: DataFrame, bucket: _Share, max_bytes: int
) -> DataFrame:
    """Update `rule` and `verdict` for pages that match a higher-priority rule in `bucket`."""
    keyed_rules_df = keyed_rules_df.where(bucket.holds("key"))
    depths, path_lengths = map(
        sorted, keyed_rules_df.agg(*map(F.collect_set, ["depth", "length"])).first()
    )

    def build_cascade(rule_col: str, universe: Column) -> BloomCascade:
        dfs = keyed_rules_df.select(rule_col), pages_df.select(F.explode(universe))
        return BloomCascade.build(*(df.toDF("key") for df in dfs), max_bytes)

    domains = _candidate_domains(F.col("host"), depths)
    if len(path_lengths) > SMALL_PATH_LENGTH_COUNT:
        domains = F.filter(domains, build_cascade("domain", domains).contains)
    candidate_keys = _candidate_rule_keys(domains, F.col("path"), path_lengths)
    rule_cascade = build_cascade("key", candidate_keys)
    blocklist_cascade = BloomCascade.build(
        keyed_rules_df.where(F.col("verdict") == BLOCK), keyed_rules_df, max_bytes
    )

    best_rule = F.aggregate(
        F.filter(candidate_keys, rule_cascade.contains), "rule", _higher_priority_rule
    )
    rule_verdict = F.when(blocklist_cascade.contains(F.col("rule")), BLOCK).otherwise(
        ALLOW
    )
    verdict = F.when(bucket.holds("rule"), rule_verdict).otherwise(F.col("verdict"))
    return pages_df.withColumn("rule", best_rule).withColumn("verdict", verdict)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule` and its `verdict`.

    `rules_df` follows `RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer
    host. A rule listed with both verdicts blocks. Rules with no host, an unknown verdict, or a path
    that does not start with `/` are ignored; a null or empty path matches every path.

    If no rule matches, as with a null or malformed URL, `rule` is null and the verdict is
    `default`. Every row is classified independently, including duplicates and very long URLs.
    Existing columns with these four names are overwritten, and empty input returns no rows.

    `max_bytes` limits the size of each cascade and does not affect verdicts. Each additional rule
    bucket it requires costs a scratch copy of the pages, so drop unneeded columns first.
    """
    keyed_rules_df = _add_rule_keys(rules_df)
    url = F.col("url")
    parsed_df = pages_df.withColumns({"host": url_host(url), "path": url_path(url)})
    classified_df = parsed_df.withColumns(
        {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}
    )
    pending_buckets = [_Share()]
    while pending_buckets:
        bucket = pending_buckets.pop()
        previous_df = classified_df
        try:
            classified_df = _apply_rules(previous_df, keyed_rules_df, bucket, max_bytes)
        except CascadeTooLarge:
            if bucket.n_shares >= MAX_SALT_BUCKETS:
                raise
            pending_buckets += bucket.halves()
            continue
        if pending_buckets:
            classified_df = materialize(classified_df)
            release(previous_df)
    return classified_df
