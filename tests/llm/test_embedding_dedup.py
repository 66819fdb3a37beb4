from collections import Counter

import numpy as np
import pytest

from halfstar.llm.embedding_dedup import (
    deduplicate_vectors,
    group_similar_embeddings,
    estimate_link_recall,
)
from halfstar.llm.pivot_index import (
    CORE,
    IndexSettings,
    count_shared_values,
    normalize_rows,
)
from halfstar.llm.pivot_lists import build_postings, tile_postings
from tests.llm.brute_force import min_component_ids
from tests.llm.made_up_corpus import make_corpus_df, make_edge_case_embeddings
from tests.support import sort_rows, collect_sorted_rows

# Use few pivots and short posting lists so that even small tables need a multi-level index.
DEEP_INDEX_SETTINGS = IndexSettings(max_pivots=32, split_rows=100)


def make_rows_and_links(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[list[tuple], list[tuple]]:
    vectors = vectors.astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None]), 1
    )
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return rows, list(zip(*np.nonzero(adjacency)))


def random_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape) * (unit_vectors != 0)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_single_label_df(spark, vectors: np.ndarray):
    return make_corpus_df(
        spark, "embeddings", [(n, v, 0) for n, v in enumerate(vectors.tolist())]
    )


def test_count_shared_values_ignores_negative_padding():
    left = np.array([[1, 2, 3], [-1, -1, 9]])
    right = np.array([[3, 1, 7], [-1, 4, 5]])
    assert count_shared_values(left, right).tolist() == [[2, 0], [0, 0]]


def test_large_cluster_has_exact_link_counts_with_small_tiles(large_scale_spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))
    near_duplicates = centres[[0] * 150 + [*range(100)] * 2] + rng.normal(
        scale=0.03, size=(350, 32)
    )
    vectors = rng.permutation(
        np.concatenate([near_duplicates, near_duplicates[[0] * 60 + [200] * 3]])
    )
    rows, links = make_rows_and_links(vectors, rng.integers(2, size=len(vectors)))
    degrees = Counter(node for link in links for node in link)
    min_ids = min_component_ids(range(len(rows)), links)

    embeddings_df = make_corpus_df(large_scale_spark, "embeddings", rows)
    groups_df = group_similar_embeddings(
        embeddings_df, settings=IndexSettings(tile_rows=16)
    )
    assert collect_sorted_rows(groups_df) == [
        (n, degrees[n], min_id, n == min_id) for n, min_id in enumerate(min_ids)
    ]


@pytest.mark.parametrize("settings", [IndexSettings(), DEEP_INDEX_SETTINGS])
def test_high_recall_and_no_false_positives_near_threshold(spark, settings):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(500, 64)), [2] * 499 + [200], axis=0)
    vectors = centres + rng.normal(scale=0.14, size=centres.shape)
    rows, links = make_rows_and_links(vectors, np.zeros(len(vectors), int))
    true_degrees = np.bincount(np.ravel(links), minlength=len(rows))

    embeddings_df = make_corpus_df(spark, "embeddings", rows)
    groups_df = group_similar_embeddings(embeddings_df, settings=settings)
    degrees = np.array([row[1] for row in collect_sorted_rows(groups_df)])
    assert (degrees <= true_degrees).all() and 200 < true_degrees[:998].sum() < 800
    assert (
        degrees[:998].sum() >= 0.9 * true_degrees[:998].sum()
        and degrees.sum() >= 0.9 * true_degrees.sum()
    )
    estimated_recall = estimate_link_recall(
        embeddings_df, groups_df, every=5, block_rows=100
    )
    assert estimated_recall == pytest.approx(
        degrees[::5].sum() / true_degrees[::5].sum()
    )


def test_mixed_dimension_vectors_are_indexed_without_truncation(spark):
    rng = np.random.default_rng(2)
    high_dim = normalize_rows(rng.normal(size=(200, 256)) * (np.arange(256) >= 64))
    vectors = [
        *high_dim,
        *random_vectors_at_cosine(high_dim, 0.9801, rng),
        *rng.normal(size=(3_000, 64)),
    ]
    rows = [(n, vector.tolist(), n // 2_000) for n, vector in enumerate(vectors)]
    duplicates = (
        group_similar_embeddings(make_corpus_df(spark, "embeddings", rows))
        .where("NOT kept")
        .collect()
    )
    assert len(duplicates) >= 190 and all(
        row.vec_id == row.component_id + 200 for row in duplicates
    )


@pytest.mark.parametrize("rank", [6, 64])
def test_recall_stays_high_for_anisotropic_embeddings(spark, rank):
    rng = np.random.default_rng(3)
    residuals = normalize_rows(
        rng.normal(size=(2_000, rank)) @ rng.normal(size=(rank, 64))
    )
    anisotropic = normalize_rows(np.sqrt(0.87 / 64) + np.sqrt(0.13) * residuals)
    vectors = np.concatenate(
        [anisotropic, random_vectors_at_cosine(anisotropic[:1_000], 0.9801, rng)]
    )
    rows, links = make_rows_and_links(vectors, np.zeros(len(vectors), int))
    true_degrees = np.bincount(np.ravel(links), minlength=len(rows))
    degrees = np.array(
        collect_sorted_rows(
            group_similar_embeddings(make_single_label_df(spark, vectors))
        )
    )[:, 1]
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.95 * true_degrees.sum()


@pytest.mark.parametrize(
    "case, most", [("common direction", 8), ("a third near copies", 2.1)]
)
def test_vector_replication_factor_is_bounded(spark, case, most):
    rng, n_rows = np.random.default_rng(4), 15_000
    vectors = rng.normal(size=(n_rows, 64))
    if case == "common direction":
        vectors += np.sqrt(0.87 / 0.13)
    else:
        vectors[::3] = vectors[1] + 0.05 * vectors[::3]
    postings_df = build_postings(
        deduplicate_vectors(make_single_label_df(spark, vectors)), 0.98, IndexSettings()
    )
    assert tile_postings(postings_df, IndexSettings()).count() <= most * n_rows


def test_clusters_in_multiple_posting_lists_are_counted_once(spark):
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.normal(size=(400, 24)), 12, axis=0)
    embeddings_df = make_single_label_df(
        spark, centres + rng.normal(scale=0.03, size=centres.shape)
    )
    settings = IndexSettings(max_pivots=32, list_rows=40, split_rows=150)
    postings_df = build_postings(deduplicate_vectors(embeddings_df), 0.98, settings)
    assert not postings_df.where(f"zone = {CORE} AND size(earlier) > 0").isEmpty()
    actual = collect_sorted_rows(
        group_similar_embeddings(embeddings_df, settings=settings)
    )
    assert actual == [(n, 11, n - n % 12, n % 12 == 0) for n in range(len(centres))]


@pytest.mark.parametrize(
    "length, noise", [(1, 1.0), (2, 1.0), (3, 0.3), (48, 0.1), (48, 0.14)]
)
def test_ball_partitioning_finds_all_links_in_and_around_dense_cluster(
    spark, length, noise
):
    rng = np.random.default_rng(length)
    scales = noise * np.append(np.ones(500), np.linspace(0, 3, 100))[:, None]
    vectors = 1 + scales * rng.normal(size=(600, length))
    rows, links = make_rows_and_links(vectors, np.zeros(len(vectors), int))
    degrees = np.bincount(np.ravel(links), minlength=600)
    min_ids = min_component_ids(range(600), links)
    settings = IndexSettings(miss_rate=0, list_rows=100, tile_rows=64)
    actual = collect_sorted_rows(
        group_similar_embeddings(
            make_single_label_df(spark, vectors), settings=settings
        )
    )
    assert actual == [
        (n, degrees[n], min_id, n == min_id) for n, min_id in enumerate(min_ids)
    ]


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    groups_df = group_similar_embeddings(
        make_corpus_df(spark, "embeddings", make_edge_case_embeddings())
    )
    singletons = [(n, 0, n, True) for n in [*range(4, 9), *range(100, 112)]]
    linked = [(n, 4, 1, n == 1) for n in (1, 1, 2, 3, None)]
    assert collect_sorted_rows(groups_df) == sort_rows(singletons + linked)
