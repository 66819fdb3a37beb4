import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.knapsack import (
    PricingSolver,
    solve_bounded_knapsack,
    unbounded_knapsack_values,
)
from halfstar.llm.packing import assemble_sequences, pack_pieces, pack_tokens
from halfstar.llm.packing_plan import (
    best_fit_decreasing,
    compute_dual_bound,
    plan_packing,
    solve_configuration_lp,
)
from halfstar.llm.queries import (
    PACKING_TOKENIZER,
    packed_sequences,
    resolve_tokenizer_path,
)
from halfstar.llm.token_pieces import TextEncoder, tokenize_into_pieces
from tests.llm.made_up_corpus import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [" ", "\n", " ", "́", "'s", "Σ", "12", "<|endoftext|>"]
text_fragments = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, TextEncoder]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.is_wordwise == (request.param == PACKING_TOKENIZER)
    return tokenizer, encoder


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@settings(max_examples=150)
@given(texts=st.lists(st.lists(text_fragments).map("".join), min_size=1))
def test_encoder_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("seed", range(20))
def test_bounded_knapsack_finds_max_value_layout(seed):
    rng = np.random.default_rng(seed)
    prices = rng.random(8)
    counts = np.array([0, *rng.integers(4, size=7)])
    capacity = seed + 1
    candidates = np.array(list(product(*(range(n + 1) for n in counts))))
    layout = solve_bounded_knapsack(prices, counts, capacity)
    assert sum(layout) <= capacity and all(layout.count(n) <= counts[n] for n in layout)
    max_value = (candidates @ prices)[candidates @ np.arange(8) <= capacity].max()
    assert prices[layout].sum() == pytest.approx(max_value)


@pytest.mark.parametrize("seed", range(6))
def test_pricing_solver_stays_exact_as_prices_and_counts_decrease(seed):
    rng = np.random.default_rng(seed)
    solver = PricingSolver()
    prices = np.arange(301) * rng.uniform(1, 1 + 0.1**seed, size=301)
    counts = np.append(0, rng.integers(3, size=300))
    unbounded_layout = solve_bounded_knapsack(prices, np.append(0, [300] * 300), 300)
    assert unbounded_knapsack_values(prices)[-1] == pytest.approx(
        prices[unbounded_layout].sum(), rel=1e-10
    )
    for capacity in rng.integers(301, size=80).tolist():
        layout = solver.dearest(prices, counts, capacity)
        optimal = solve_bounded_knapsack(prices, counts, capacity)
        assert prices[layout].sum() == pytest.approx(prices[optimal].sum(), rel=1e-10)
        np.subtract.at(counts, layout, 1)
        prices[layout] *= 0.99
        assert sum(layout) <= capacity and counts.min() >= 0


def min_sequence_count(piece_lengths: list[int], capacity: int) -> int:
    """Return the minimum sequence count by trying each piece in every open sequence and a new one."""
    packings = {()}
    for length in piece_lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


@settings(max_examples=150)
@given(st.lists(st.integers(1, 100) | st.integers(20, 45), max_size=10))
def test_small_plans_are_optimal_and_lower_bound_holds(piece_lengths):
    _, lower_bound = next(solve_configuration_lp(Counter(piece_lengths), 100))
    assert (
        lower_bound
        <= plan_packing(Counter(piece_lengths), 100).total()
        == min_sequence_count(piece_lengths, 100)
    )


def test_skewed_histogram_packs_close_to_lower_bound():
    histogram = dict.fromkeys(range(20, 680, 5), 100) | {700: 13_200}
    assert next(solve_configuration_lp(histogram, 2048))[1] == 6_762
    assert plan_packing(histogram, 2048).total() <= 6_767
    assert best_fit_decreasing({}, histogram, 2048).total() == 6_800


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_has_one_slot_per_piece_and_is_no_worse_than_best_fit(histogram):
    slots = Counter()
    plan = plan_packing(histogram, 40)
    assert plan.total() <= best_fit_decreasing({}, histogram, 40).total()
    for layout, n in plan.items():
        assert sum(layout) <= 40 and n > 0
        slots.update({length: n * count for length, count in Counter(layout).items()})
    assert slots == histogram


def test_linear_program_outperforms_best_fit_decreasing():
    histogram = Counter(np.random.default_rng(0).integers(75, 225, 20_000).tolist())
    lower_bound = sum(length * n for length, n in histogram.items()) / 512
    assert sum(plan_packing(histogram, 512).values()) < 1.003 * lower_bound
    assert sum(best_fit_decreasing({}, histogram, 512).values()) > 1.02 * lower_bound


@pytest.mark.parametrize(
    "histogram, prices, least",
    [
        ({34: 1_800, 19: 3_000}, {34: 2, 19: 1}, 1_320),
        ({54: 1_800, 37: 3_000, 19: 1_800}, {54: 3, 37: 2, 19: 1}, 2_640),
    ],
)
def test_dual_prices_reach_optimum_when_fullest_layouts_are_suboptimal(
    histogram, prices, least
):
    """At these dual prices no 100-token layout has a value above 5, so `least` is a lower bound."""
    arrays = (
        np.array([mapping.get(n, 0.0) for n in range(101)])
        for mapping in (histogram, prices)
    )
    assert compute_dual_bound(*arrays, 100) == pytest.approx(least)
    assert sum(plan_packing(histogram, 100).values()) == least


def test_packed_sequences_splits_and_packs_edge_case_documents(
    large_scale_spark, tmp_path
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    rows = make_edge_case_documents() + [
        (n, "a " * n) for n in (2046, 2047, 2048, 4095)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece_ids), zlib.crc32(piece_ids))
            )

    pieces = packed_sequences(
        large_scale_spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    lengths = sequence_lengths(pieces)
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert max(lengths) == 2048 and len(lengths) == -(-sum(lengths) // 2048)


def test_assembled_sequences_contain_token_ids_of_their_pieces(spark):
    docs_df = make_corpus_df(
        spark, "documents", documents(prose(seed, seed) for seed in range(30))
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 32, end_id=7
        ),
        32,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_repacking_overwrites_existing_offsets(spark):
    pieces_df = spark.range(30).selectExpr(
        "1 AS doc_id", "0 AS piece", "3 AS length", "'x' AS offset"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == ["doc_id", "piece", "length", "sequence_id", "offset"]
    assert sequence_lengths(packed_df.collect()) == [9] * 10
    with pytest.raises(ValueError, match="30 pieces"):
        pack_pieces(pieces_df, 2)


def test_pack_tokens_computes_and_shuffles_tokens_once(either_spark):
    docs_df = make_corpus_df(
        either_spark, "documents", documents(prose(n, n) for n in range(30))
    )
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 32
    )
    conflicting_columns = [
        f"'{name}' AS {name}" for name in ("_piece", "pin", "parcel", "row", "note")
    ]
    packed_df = pack_tokens(pieces_df.selectExpr("*", *conflicting_columns), 32)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.selectExpr("*", *conflicting_columns), 32)
    )
    plan = get_executed_plan(packed_df).split("Initial Plan")[0]
    assert "MapInArrow" not in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 2
