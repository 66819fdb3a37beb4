import random
from itertools import combinations

import pyarrow as pa
import pytest

from halfstar.llm.queries import simhash_near_duplicates
from halfstar.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from halfstar.operators.joins import SALT
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    make_corpus_df,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    near_duplicates = [prose(50, 600 + 3 * step) for step in range(30)]
    extra_rows = [
        (900 - n, text, "en", "src0", 0) for n, text in enumerate(near_duplicates)
    ]
    return make_edge_case_documents() + extra_rows


@pytest.fixture(scope="module")
def fingerprints(rows) -> list[int]:
    return [to_signed_int64(brute_force.simhash(row[1])) for row in rows]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[-1]):
        masks = build_covering_masks(radius, fixed_mask)
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            mask & fixed_mask == fixed_mask for mask in masks
        )
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for bits in combinations(free_bits, radius):
            assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("radius, bucket_limit", [(2, 8), (3, 1_000)])
def test_oversized_buckets_preserve_connected_components(spark, radius, bucket_limit):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(700))
    nodes = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
    edges = link_fingerprints(nodes_df, radius, bucket_limit).collect()
    expected_edges = [
        (nodes[i], nodes[j])
        for i, j in brute_force.find_near_duplicate_pairs(nodes, radius)
    ]
    assert brute_force.components(nodes, edges) == brute_force.components(
        nodes, expected_edges
    )


def test_groups_match_brute_force(large_scale_spark, rows, fingerprints):
    ids = [row[0] for row in rows]
    min_ids = brute_force.min_component_ids(
        ids, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    )
    groups_df = simhash_groups(make_corpus_df(large_scale_spark, "documents", rows))
    assert collect_sorted_rows(groups_df) == sort_rows(zip(ids, fingerprints, min_ids))
    assert len(set(min_ids[-30:])) < len(set(fingerprints[-30:]))


def test_deduplication_keeps_one_row_per_group(spark, rows, fingerprints):
    edges = brute_force.find_near_duplicate_pairs(fingerprints, 2)
    groups = brute_force.components(range(len(rows)), edges)
    min_ids = brute_force.min_component_ids([row[0] for row in rows], edges)
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(make_corpus_df(spark, "documents", rows))
    )
    kept_indices = [rows.index(row) for row in deduplicated]
    assert sorted(min(groups[i]) for i in kept_indices) == sorted(
        set(map(min, groups.values()))
    )
    assert all(rows[i][0] == min_ids[i] for i in kept_indices)


def test_skewed_duplicates_use_salted_anti_join(large_scale_spark):
    unique_rows = [(n, prose(n, 30), "en", "src0", 0) for n in range(300)]
    higher_id_duplicate = (900, *unique_rows[1][1:])
    rows = unique_rows + [unique_rows[0], higher_id_duplicate] * 300
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(large_scale_spark, "documents", rows)
    )
    assert collect_sorted_rows(deduplicated_df) == unique_rows
    anti_joins = [
        line
        for line in get_executed_plan(deduplicated_df).splitlines()
        if "LeftAnti" in line
    ]
    assert anti_joins and all(SALT in join for join in anti_joins)


def test_query_formats_fingerprints_as_sixteen_hex_digits(spark, rows, tmp_path):
    groups_df = simhash_near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    expected = [
        (doc_id, f"{brute_force.simhash(text):016x}") for doc_id, text, *_ in rows
    ]
    assert collect_sorted_rows(groups_df.select("doc_id", "fingerprint")) == sort_rows(
        expected
    )
