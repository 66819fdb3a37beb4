"""Tests for conversation repair. All chat turns are synthetic."""

import random
import time
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.conversations import Repair
from halfstar.llm.edit_search import EditCosts, EditSearch
from tests.llm import brute_force
from tests.llm.made_up_corpus import make_corpus_df, make_edge_case_conversations
from tests.support import sort_rows, collect_sorted_rows

turn_patterns = st.lists(
    st.tuples(st.sampled_from("suuaa?"), st.sampled_from("...bdt")), max_size=40
)
edit_costs = st.builds(EditCosts, *[st.integers(1, 9)] * 3, st.integers(0, 9))


def make_edit_search(turns, costs: EditCosts = EditCosts()) -> EditSearch:
    return EditSearch.of_turns(
        *("".join(turn[n] for turn in turns) for n in (0, 1)), costs
    )


def get_cost_and_audit(search: EditSearch) -> tuple[int, str]:
    moves = search.cheapest()
    return sum(move.cost for move in moves), "".join(move.audit for move in moves)


@pytest.mark.parametrize("n_turns", range(4))
def test_edit_search_matches_exhaustive_search_on_short_conversations(n_turns):
    for turns in product(["s.", "u.", "a.", "?.", "st", "at", "ub"], repeat=n_turns):
        assert get_cost_and_audit(
            make_edit_search(turns)
        ) == brute_force.find_best_audit_exhaustive(turns)


@settings(max_examples=400)
@given(turn_patterns, edit_costs)
def test_edit_search_matches_dynamic_programming_reference(turns, costs):
    assert get_cost_and_audit(
        make_edit_search(turns, costs)
    ) == brute_force.find_best_audit_dp(turns, **vars(costs))


@settings(max_examples=200)
@given(turn_patterns, edit_costs, st.integers(1, 7))
def test_segmentation_does_not_change_result(turns, costs, segment_size):
    segments = [
        turns[start : start + segment_size]
        for start in range(0, len(turns), segment_size)
    ]
    chained = EditSearch(
        [make_edit_search(segment, costs).as_step() for segment in segments], costs
    )
    assert get_cost_and_audit(chained) == get_cost_and_audit(
        make_edit_search(turns, costs)
    )


@pytest.mark.parametrize("initials", ["s", "u", "sua?"])
def test_long_conversations_take_linear_time(initials):
    rng = random.Random(0)
    turns = [(rng.choice(initials), rng.choice("...t")) for _ in range(20_000)]
    start_time = time.process_time()
    get_cost_and_audit(make_edit_search(turns))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("segment_turns", [3, 512])
def test_reports_turns_and_digests_match_brute_force(large_scale_spark, segment_turns):
    rows = make_edge_case_conversations()
    turns_by_id = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_id[conv_id].append(turn)
    expected = {
        conv_id: brute_force.repair_conversation(turns)
        for conv_id, turns in turns_by_id.items()
    }

    conversations_df = make_corpus_df(large_scale_spark, "conversations", rows)
    repair = Repair.of(conversations_df, segment_turns=segment_turns)
    assert collect_sorted_rows(repair.report()) == sort_rows(
        (c, *r.report) for c, r in expected.items()
    )
    assert collect_sorted_rows(repair.digests()) == sort_rows(
        (c, r.sha256) for c, r in expected.items()
    )
    expected_turns = [
        (c, n, *turn) for c, r in expected.items() for n, turn in enumerate(r.turns)
    ]
    assert collect_sorted_rows(repair.turns()) == sort_rows(expected_turns)
    assert repair.segments.agg(F.max(F.length("faults"))).first()[0] <= segment_turns


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (2, "user", " "),
        (5, "user", "Why?"),
        (6, "user", "Why?"),
        (7, "user", "Because"),
    ]
    repair = Repair.of(
        make_corpus_df(spark, "conversations", [(9, *turn) for turn in turns])
    )
    assert collect_sorted_rows(repair.report()) == [(9, 2, 1, 1, 1, 4, 17, "KIKDKDR")]
    assert [row[2:] for row in collect_sorted_rows(repair.turns())] == [
        ("system", "Be brief.", 0),
        ("user", "", None),
        ("assistant", "Hello!", 1),
        ("user", "Why?", 5),
        ("assistant", "Because", 7),
    ]


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
