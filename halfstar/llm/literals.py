"""Propagate literals through assignments and score them by the sensitivity of the target names."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from halfstar.llm.assignments import (
    BARE,
    ITEM_SUFFIX,
    QUOTED_KINDS,
    Assignment,
    Operand,
    lex_assignments,
)

# Words that mark a name as sensitive, mapped to a confidence score.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "pwd", "secret", "token", "apikey"], 1.0
    ),
    **dict.fromkeys(["passwords", "passphrases", "secrets", "apikeys"], 0.8),
    **dict.fromkeys(
        ["pass", "credential", "credentials", "authorization", "bearer"], 0.8
    ),
    **dict.fromkeys(["auth", "salt", "signature", "cookie"], 0.6),
    "key": 0.4,
}

# A qualifier followed by a key noun names a credential. A trailing metadata word only describes one.
KEY_NOUNS = frozenset("key keys tokens".split())
KEY_QUALIFIERS = frozenset(
    "access account api auth client encryption master private signing".split()
)
METADATA_WORDS = frozenset(
    "count dir endpoint env field file format header hint id label length name path pattern "
    "policy prompt size type uri url".split()
)

MIN_SECRET_LENGTH = 6

# Values with at least this much total entropy get the maximum entropy score.
ENTROPY_SATURATION_BITS = 32

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"\[.*\]|<.*>|\{.*\}|\$\{.*\}|%\(?\w+\)?[s%]|(.)\1*|password"
    r"|(?:your|example|dummy|change_?me|todo).*",
    re.IGNORECASE,
)


class Value(NamedTuple):
    """Summary of a string's scoring features that stays small under concatenation.

    Concatenation never reduces total entropy, so the character `counts` are dropped once their
    entropy reaches `ENTROPY_SATURATION_BITS`. This keeps even `a = a + a` on every line cheap.
    """

    counts: Counter[str] | None
    is_placeholder: bool
    has_quoted_space: bool
    has_digit: bool

    @classmethod
    def of(cls, text: str, is_quoted: bool = True) -> "Value":
        counts = Counter(text)
        flags = is_quoted and " " in counts, any(map(str.isdigit, counts))
        return cls(
            _counts_if_unsaturated(counts), bool(_PLACEHOLDER.fullmatch(text)), *flags
        )

    def joined(self, other: "Value") -> "Value":
        return Value(
            self.counts
            and other.counts
            and _counts_if_unsaturated(self.counts + other.counts),
            self.is_placeholder and other.is_placeholder,
            self.has_quoted_space or other.has_quoted_space,
            self.has_digit or other.has_digit,
        )

    def plausibility(self) -> float:
        """Score from 0 to 1 how much the value resembles a secret, not a placeholder or prose."""
        if (
            self.is_placeholder
            or self.counts
            and self.counts.total() < MIN_SECRET_LENGTH
        ):
            return 0.0
        entropy_score = (
            _entropy_bits(self.counts) / ENTROPY_SATURATION_BITS if self.counts else 1.0
        )
        return entropy_score * (
            0.4 if self.has_quoted_space and not self.has_digit else 1.0
        )


class ScoredLiteral(NamedTuple):
    start: int
    end: int
    score: float
    target: str


def _entropy_bits(counts: Counter[str]) -> float:
    length = counts.total()
    return sum(n * math.log2(length / n) for n in counts.values())


def _counts_if_unsaturated(counts: Counter[str]) -> Counter[str] | None:
    """Return the counts, or None if their entropy reaches `ENTROPY_SATURATION_BITS`.

    Counts are capped at 2 ** `ENTROPY_SATURATION_BITS`, since one different character among that
    many identical ones is enough to saturate.
    """
    if _entropy_bits(counts) >= ENTROPY_SATURATION_BITS:
        return None
    return Counter(
        {
            character: min(n, 2**ENTROPY_SATURATION_BITS)
            for character, n in counts.items()
        }
    )


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly an identifier, in any casing style, suggests a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    if any(
        prev in KEY_QUALIFIERS and word in KEY_NOUNS
        for prev, word in zip(words, words[1:])
    ):
        return 1.0
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words)


def _resolve_references(
    text: str, assignments: list[Assignment]
) -> Iterator[tuple[list[int], list[Operand]]]:
    """Yield, for each assignment, the indices of the assignments it reads and its own literals.

    A name resolves to its most recent assignment, or to its first if it is a forward reference.
    """
    bindings = {
        name: index for index, (name, *_) in reversed(list(enumerate(assignments)))
    }
    for index, (name, operands, is_append, is_collection) in enumerate(assignments):
        sources = [bindings[name]] * is_append
        literals = []
        if is_collection:
            sources.append(bindings[name + ITEM_SUFFIX])
        for operand in operands:
            source = bindings.get(text[operand.start : operand.end])
            if source is not None and operand.kind not in QUOTED_KINDS:
                sources.append(source)
            elif operand.kind in (BARE, *QUOTED_KINDS) and operand.start < operand.end:
                literals.append(operand)
        bindings[name] = index
        yield sources, literals


def _topological_sort(
    targets: Sequence[int], sources: Sequence[list[int]]
) -> list[int]:
    """Return the targets and their transitive sources in dependency order, except within cycles."""
    order, visited = [], [False] * len(sources)
    stack = [(index, False) for index in reversed(targets)]
    while stack:
        index, is_expanded = stack.pop()
        if is_expanded:
            order.append(index)
        elif not visited[index]:
            visited[index] = True
            stack += [(index, True), *((source, False) for source in sources[index])]
    return order


def find_sensitive_literals(text: str, min_score: float) -> Iterator[ScoredLiteral]:
    """Yield the literals that flow into a sensitive name, directly or through other constants.

    A forward pass constant-folds each value assigned to a sensitive name and scores the result. A
    backward pass propagates each score to the assignments the value was built from. Both passes run
    in linear time. A list assigned to a sensitive name is scored per item rather than as a whole.
    """
    assignments = list(lex_assignments(text))
    names = [assignment.name for assignment in assignments]
    name_scores = {name: score_name_sensitivity(name) for name in set(names)}
    sensitivity = [
        0.0 if is_collection else name_scores[name]
        for name, *_, is_collection in assignments
    ]
    if not (targets := [index for index, weight in enumerate(sensitivity) if weight]):
        return
    sources, literals = zip(*_resolve_references(text, assignments))
    order = _topological_sort(targets, sources)
    values = {}
    findings = {}
    for index in order:
        parts = [
            Value.of(text[start:end], kind != BARE)
            for kind, start, end in literals[index]
        ]
        if parts := parts + [
            values[source] for source in sources[index] if source in values
        ]:
            name, values[index] = names[index], reduce(Value.joined, parts)
            if (
                score := sensitivity[index] * values[index].plausibility()
            ) >= min_score:
                findings[index] = score, name

    for index in reversed(order):
        if finding := findings.get(index):
            for source in sources[index]:
                findings[source] = max(findings.get(source, finding), finding)
            yield from (
                ScoredLiteral(start, end, *finding) for _, start, end in literals[index]
            )
