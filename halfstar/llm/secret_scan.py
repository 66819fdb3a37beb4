"""Detect and redact credentials in documents.

Three regex patterns match secrets with a known format. An assignment-aware lexer adds secrets that
can only be identified by the name they are assigned to. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.assignments import ASSIGNMENT_PREFILTER_PATTERN
from halfstar.llm.literals import find_sensitive_literals
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import make_text_udf

MIN_SCORE = 0.5
MASK = "[SECRET]"
LEXED_KIND = "literal"

# Maps each kind to a regex whose capture group is the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

_FINDING_TYPE = (
    "kind string, start int, end int, secret_start int, score double, target string"
)
_FINDING_FIELDS = [
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.string(),
]


class Finding(NamedTuple):
    """A detected secret. Offsets are in code points, and `end` is exclusive.

    An `assign` span includes the name that precedes the secret.
    """

    kind: str
    start: int
    end: int
    secret_start: int
    score: float = 1.0
    target: str | None = None


def _prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for texts matching `pattern`, using Arrow's linear-time regex engine."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _scan_texts(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, text in _prefilter_texts(texts, pattern):
            matches = (
                m
                for m in re.finditer(pattern, text, re.ASCII)
                if len(m[1]) >= min_length
            )
            findings_by_row[row] += (
                Finding(kind, *match.span(), match.start(1)) for match in matches
            )
    for row, text in _prefilter_texts(texts, ASSIGNMENT_PREFILTER_PATTERN):
        for start, end, score, target in find_sensitive_literals(text, min_score):
            findings_by_row[row].append(
                Finding(LEXED_KIND, start, end, start, score, target)
            )
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_by_row
    ]


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `secrets` column holding an array of `Finding`, sorted by start and then by kind.

    Kinds are ordered as in `PATTERNS`, each with leftmost, non-overlapping matches, followed by
    `literal` for values the lexer scores at `min_score` or higher, with the name they are assigned
    to as `target`. Findings of different kinds may overlap. Null or empty texts get an empty array.
    Each row is scanned independently and in full. An existing `secrets` column is replaced, and
    empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        fields = list(zip(Finding._fields, _FINDING_FIELDS))
        return pa.array(_scan_texts(texts, min_score), pa.list_(pa.struct(fields)))

    scan_udf = make_text_udf(
        docs.sparkSession, scan_batch, f"array<struct<{_FINDING_TYPE}>>"
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text()))


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start > cursor or not parts:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redacted_text_or_null(spark: SparkSession, mask: str, min_score: float) -> Column:
    """Return the redacted text, or null if there are no secrets.

    Most texts are unchanged, so this avoids serializing them back from the Python worker.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scan_results = zip(texts, _scan_texts(texts, min_score))
        redacted = [
            _mask_findings(text.as_py(), findings, mask) if findings else None
            for text, findings in scan_results
        ]
        return pa.array(redacted, pa.string())

    return make_text_udf(spark, redact_batch, "string")(sanitize_text())


def redact_secrets(
    docs: DataFrame, mask: str = MASK, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace every secret in `text` with `mask`, preserving all rows and columns.

    Overlapping or adjacent secrets share one mask, and the names preceding them are kept. Texts
    without secrets, including null and empty ones, are unchanged. Each row is scanned independently
    and in full, and empty input returns no rows.
    """
    redacted_text = _redacted_text_or_null(docs.sparkSession, mask, min_score)
    return docs.withColumn("text", F.coalesce(redacted_text, "text"))
