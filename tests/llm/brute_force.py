"""Brute-force implementations of the corpus operators, used as test oracles."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations, pairwise, product
from os.path import commonprefix
from typing import NamedTuple

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        if node not in component_by_node:
            component, frontier = {node}, {node}
            while (
                frontier := {dst for src in frontier for dst in neighbours[src]}
                - component
            ):
                component |= frontier
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def min_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's component. Edges are pairs of row indices."""
    component_by_row = components(range(len(ids)), edges)
    return [
        min(
            (
                ids[member]
                for member in component_by_row[row]
                if ids[member] is not None
            ),
            default=None,
        )
        for row in range(len(ids))
    ]


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: Sequence[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def remove_duplicate_spans(
    texts: Sequence[str | None], width: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = (
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    counts = Counter(windows)
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def extract_alphabetic_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def is_one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = len(commonprefix([a, b]))
    return a[i + 1 :] in (b[i:], b[i + 1 :]) or a[i:] == b[i + 1 :]


def find_spelling_variants(
    words: Iterable[str], min_count: int = 5, ratio: int = 5
) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) for each word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= 6 and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if (a[:2] == b[:2] or a[-2:] == b[-2:]) and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)

    def find_form(word: str) -> str | None:
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if best and counts[best] >= ratio * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_form(word)) if find_form(word) else word

    return [
        (w, find_form(w), find_root(w), n, len(neighbours[w]), counts.get(find_form(w)))
        for w, n in counts.items()
    ]


def _candidate_edits(
    role_code: str, fault: str, rerole: int, delete: int, truncated: int
) -> list[tuple]:
    """Return the allowed edits for a turn as (cost, edit code, resulting role code)."""
    penalty = truncated * (fault == "t")
    retaining_edits = [
        (penalty, "K", role_code),
        (penalty + rerole, "R", "u"),
        (penalty + rerole, "R", "a"),
    ]
    return [(delete, "D", "")] + retaining_edits * (fault not in "bd")


def find_best_audit_exhaustive(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Return the minimum (cost, audit) for a short sequence of (role code, fault) turns."""
    inserts = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    paths = inserts
    for turn in turns:
        extensions = product(paths, _candidate_edits(*turn, 3, 4, 3), inserts)
        paths = [tuple(a + b + c for a, b, c in zip(*parts)) for parts in extensions]
        paths = [path for path in paths if re.fullmatch("s?(ua)*u?", path[2])]
    return min(path[:2] for path in paths if re.fullmatch("(s?(ua)+)?", path[2]))


def find_best_audit_dp(
    turns, rerole=3, delete=4, insert=3, truncated=3
) -> tuple[int, str]:
    """Return the minimum (cost, audit) for any number of turns, keeping the best prefix per last role."""
    optional_inserts = [(0, "", ""), (insert, "I", "u"), (insert, "I", "a")]

    def extend(paths: list[tuple], edits: list[tuple]) -> list[tuple]:
        return [
            (cost + edit_cost, audit + edit, role or last_role)
            for (cost, audit, last_role), (edit_cost, edit, role) in product(
                paths, edits
            )
            if not role or last_role + role in ("s", "u", "su", "ua", "au")
        ]

    paths = [(0, "", "")]
    for turn in turns:
        paths = extend(extend(paths, optional_inserts), optional_inserts)
        paths = extend(paths, _candidate_edits(*turn, rerole, delete, truncated))
        paths = list({path[2]: path for path in sorted(paths, reverse=True)}.values())
    paths = extend(extend(paths, optional_inserts), optional_inserts)
    return min(path[:2] for path in paths if path[2] in ("", "a"))


class RepairedConversation(NamedTuple):
    report: tuple
    turns: list[tuple]
    sha256: str


def repair_conversation(input_rows: Iterable[Sequence]) -> RepairedConversation:
    """Validate and repair one conversation, given as (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in input_rows]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    faults, seen = "", set()
    for _, role, text in rows:
        last_char = "".join(split_words(text))[-1:]
        faults += (
            "b"
            if not last_char
            else "d" if (role, text) in seen else ".t"[last_char not in ".!?"]
        )
        seen.add((role, text))
    role_codes = [role[:1] or "?" for _, role, _ in rows]
    cost, audit = find_best_audit_dp(list(zip(role_codes, faults)))

    turns, remaining_rows = [], iter(rows)
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(remaining_rows)
        expected_role = "assistant" if turns and turns[-1][0][0] == "u" else "user"
        turns += [(role if edit == "K" else expected_role, text, turn)] * (edit != "D")
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)
    )
    report = (
        gaps if gaps < 2**63 else None,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
    )
    transcript = "\n".join(f"{role}:{text}" for role, text, _ in turns)
    return RepairedConversation(
        report, turns, hashlib.sha256(transcript.encode()).hexdigest()
    )


def is_symbol_word(word: str) -> bool:
    return not any(unicodedata.category(character)[0] in "LN" for character in word)


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def favourite_words(text: str) -> set[str]:
    counts = Counter(split_lowercase_words(text))
    frequent = {
        word for word, n in counts.items() if n > 1 and 100 * n >= counts.total()
    }
    return {word for word in frequent if not is_symbol_word(word)}
