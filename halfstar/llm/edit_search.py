"""Depth-first branch-and-bound search for the minimum-cost edits that make chat roles alternate.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
That pattern is modelled as a state machine. A search *step* lists, for every state, the moves that
consume one turn or one whole segment of turns. The *audit* string is the initials of the chosen
edits, in order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

# In order: no turns yet, after a system turn, after a user turn, after an assistant turn.
STATES = START, PROMPTED, ASKED, ANSWERED = range(4)
FINISHED = 4

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; each retained truncated turn adds `truncated`."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and a truncated turn nothing or more"
            )


class Move(NamedTuple):
    audit: str
    cost: int
    state: int


# Outgoing moves for each state, sorted by audit string. No audit string is a prefix of another.
Step = Sequence[Sequence[Move]]


def get_next_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def get_next_state(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


@cache
def turn_step(initial: str, fault: str, costs: EditCosts) -> Step:
    """Return the moves from each state for a turn with the given role initial and fault.

    Two consecutive inserts cancel out. An insert before a deletion can be moved after it at the
    same cost, giving a lexicographically smaller audit string. A move therefore inserts at most
    once, and only before a retained turn.
    """

    def iter_moves(state: int) -> Iterator[Move]:
        yield Move(DELETE, costs.delete, state)
        if fault in (BLANK, DUPLICATE):
            return
        penalty = costs.truncated if fault == TRUNCATED else 0
        if state == START and initial == "s":
            yield Move(KEEP, penalty, PROMPTED)
        for prefix in Move("", 0, state), Move(
            INSERT, costs.insert, get_next_state(state)
        ):
            role_matches = initial == get_next_role(prefix.state)[0]
            edit, cost = (KEEP, 0) if role_matches else (REROLE, costs.rerole)
            yield Move(
                prefix.audit + edit,
                prefix.cost + cost + penalty,
                get_next_state(prefix.state),
            )

    return [sorted(iter_moves(state)) for state in STATES]


@cache
def _build_final_step(goal: int, costs: EditCosts) -> Step:
    """Build the last step, which accepts only `goal` or, for `FINISHED`, inserts missing turns."""
    if goal != FINISHED:
        return [[Move("", 0, goal)] if state == goal else [] for state in STATES]
    missing_turns = {START: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}
    return [
        [Move(INSERT * n, costs.insert * n, ANSWERED)] for n in missing_turns.values()
    ]


def _compute_suffix_lower_bounds(
    steps: Sequence[Step], costs: EditCosts
) -> list[tuple[int, ...]]:
    """Return a lower bound on the remaining cost for each depth and state, valid for any goal.

    The bound comes from a relaxation that only requires roles to alternate, with no constraint on
    how the conversation starts or ends. Keeping a leading system turn saves at most one deletion.
    """
    bounds = [(0,) * len(STATES)] * 2
    for step in reversed(steps):
        assistant_next, user_next = (
            min(move.cost + bounds[-1][move.state] for move in step[state])
            for state in (ASKED, ANSWERED)
        )
        bounds.append(
            (max(user_next - costs.delete, 0), user_next, assistant_next, user_next)
        )
    return bounds[::-1]


class EditSearch:
    """Branch-and-bound search over a sequence of steps, reusing lower bounds across searches."""

    def __init__(self, steps: Sequence[Step], costs: EditCosts) -> None:
        self._steps = steps
        self._costs = costs
        self._bounds = _compute_suffix_lower_bounds(steps, costs)

    @classmethod
    def of_turns(cls, initials: str, faults: str, costs: EditCosts) -> "EditSearch":
        return cls([turn_step(*turn, costs) for turn in zip(initials, faults)], costs)

    def cheapest(
        self, entry_state: int = START, goal: int = FINISHED
    ) -> list[Move] | None:
        """Return the minimum-cost moves from `entry_state` to `goal`, or None if unreachable.

        Ties are broken by the smallest audit string. The result has one move per step plus a final
        move. The search starts with a cost limit close to the lower bound, which keeps it linear,
        and doubles the margin until it finds a solution or nothing is pruned by cost.
        """
        margin = self._costs.delete + self._costs.insert + 1
        while True:
            moves, has_pruned = self._explore(
                entry_state, goal, self._bounds[0][entry_state] + margin
            )
            if moves or not has_pruned:
                return moves
            margin *= 2

    def as_step(self) -> Step:
        """Collapse all steps into one, with the minimum-cost move between each pair of states."""

        def iter_moves(entry_state: int) -> Iterator[Move]:
            for goal in STATES:
                if path := self.cheapest(entry_state, goal):
                    audits, costs, _ = zip(*path)
                    yield Move("".join(audits), sum(costs), goal)

        return [sorted(iter_moves(entry_state)) for entry_state in STATES]

    def _explore(
        self, entry_state: int, goal: int, limit: int
    ) -> tuple[list[Move] | None, bool]:
        """Return the best moves costing less than `limit`, and whether cost pruned any branch.

        Prefixes are popped in audit string order, so a later one replaces the incumbent, or its
        node's entry in the dominance table, only if it costs strictly less.
        """
        steps = [*self._steps, _build_final_step(goal, self._costs)]
        bounds = self._bounds
        max_state = goal if goal < ASKED else ANSWERED
        incumbent_cost = limit
        incumbent = None
        has_pruned = False
        dominance = [[math.inf] * len(STATES) for _ in bounds]
        prefix = []
        stack = [(0, 0, Move("", 0, entry_state))]
        while stack:
            depth, cost, move = stack.pop()
            if move.state > max_state or cost >= dominance[depth][move.state]:
                continue
            if cost + bounds[depth][move.state] >= incumbent_cost:
                has_pruned = True
                continue
            dominance[depth][move.state] = cost
            prefix[depth:] = [move]
            if depth == len(steps):
                incumbent_cost, incumbent = cost, prefix[1:]
            else:
                stack += [
                    (depth + 1, cost + m.cost, m)
                    for m in reversed(steps[depth][move.state])
                ]
        return incumbent, has_pruned
