import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from halfstar.llm.bloom_cascade import BloomCascade
from halfstar.llm.queries import URL_VERDICTS_SQL, url_verdicts
from halfstar.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    classify_urls,
    create_rules_df,
)
from halfstar.sources.scratch import materialize_all
from tests.llm.made_up_corpus import make_corpus_df, make_edge_case_pages, write_corpus
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)


def keys(spark, start: int, end: int, step: int = 1):
    return spark.range(start, end, step).select(
        "id", F.format_string("key-%d", "id").alias("key")
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = keys(spark, 0, 60_000)
    cascade = BloomCascade.build(keys(spark, 0, 90_000, 30), universe_df)
    key = F.col("key")
    is_member = F.col("id") % 30 == 0
    assert (
        universe_df.where(cascade.levels[0].might_contain(key) != is_member).count()
        > 1_000
    )
    assert universe_df.where(cascade.contains(key) != is_member).count() == 0
    assert len(cascade.levels) >= 4 and cascade.n_bytes < 2 * 3_000


def test_rejects_cascade_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="100 bytes"):
        BloomCascade.build(keys(spark, 0, 1_000), keys(spark, 0, 9_000), max_bytes=100)


def test_verdicts_match_brute_force_with_many_rules(spark):
    rng = random.Random(0)

    def random_host_and_path(min_labels: int) -> tuple[str, str]:
        n_labels = rng.randint(min_labels, 4)
        host = ".".join(rng.choices(["a", "b", "ab", "ba", "cc"], k=n_labels))
        return host, "".join(rng.choices(["/", "/x", "/yy", "/é"], k=rng.randint(0, 3)))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path(2)) for _ in range(400)]
    urls = [random_host_and_path(1) for _ in range(1_500)]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else ("unknown", None)

    pages_df = make_corpus_df(
        spark, "pages", [(n, f"http://{h}{p}") for n, (h, p) in enumerate(urls)]
    )
    verdicts_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="unknown"
    )
    expected = [(n, *find_longest_match(*url)) for n, url in enumerate(urls)]
    assert (
        collect_sorted_rows(verdicts_df.select("page_id", "verdict", "rule"))
        == expected
    )
    assert {verdict for _, verdict, _ in expected} == {ALLOW, BLOCK, "unknown"}


def test_rules_exceeding_size_limit_are_sharded(spark):
    tied_rules = [
        (BLOCK, "net", "/aa/b"),
        (ALLOW, "a.net", "/aa"),
        (BLOCK, "b.a.net", "/"),
    ]
    conflicting_rules = [(ALLOW, "org", "/"), (BLOCK, "org", "/")]
    host_rules = [([ALLOW, BLOCK][n % 2], f"host{n}.com", "/") for n in range(600)]
    rules_df = spark.createDataFrame(
        tied_rules + conflicting_rules + host_rules, RULE_SCHEMA
    )
    hostnames = [
        "net",
        "a.net",
        "b.a.net",
        "org",
        *(f"host{n}.com" for n in range(0, 1_200, 3)),
    ]
    pages_df = make_corpus_df(
        spark, "pages", [(n, f"http://{x}/aa/b") for n, x in enumerate(hostnames)]
    )
    pages_df, rules_df = materialize_all(pages_df, rules_df)
    unsharded_df = classify_urls(pages_df, rules_df)
    sharded_df = classify_urls(pages_df, rules_df, max_bytes=224)
    assert set(sharded_df.inputFiles()).isdisjoint(unsharded_df.inputFiles())
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(unsharded_df)
    assert [row[-1] for row in collect_sorted_rows(sharded_df)[:4]] == [
        BLOCK,
        ALLOW,
        BLOCK,
        BLOCK,
    ]


@pytest.mark.parametrize(
    "rules",
    [
        [],
        [(BLOCK, None, "/"), (BLOCK, "", ""), (None, "net", "/"), (BLOCK, "ne", "t/")],
    ],
)
def test_all_pages_get_default_verdict_without_valid_rules(spark, rules):
    verdicts_df = classify_urls(
        make_corpus_df(spark, "pages", make_edge_case_pages()),
        create_rules_df(spark, rules),
    )
    assert collect_sorted_rows(verdicts_df.select("rule", "verdict")) == [
        (None, ALLOW)
    ] * len(make_edge_case_pages())


@pytest.mark.parametrize("case", ["sample", "odd"])
def test_query_matches_reference_sql_without_joins_or_python_udfs(
    spark, tmp_path, case
):
    edge_case_dir = write_corpus(
        tmp_path, pages=list(dict.fromkeys(make_edge_case_pages()))
    )
    data_dir = edge_case_dir if case == "odd" else get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(URL_VERDICTS_SQL).to_arrow_table()
    verdicts_df = url_verdicts(spark, data_dir)
    assert_tables_equal(verdicts_df.toArrow(), expected)
    assert not re.search(
        "Join |Python|Arrow|Pandas|hashpartitioning", get_executed_plan(verdicts_df)
    )
