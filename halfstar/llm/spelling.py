"""Group the spelling variants in a corpus by canonical form.

A rare word at edit distance 1 from a much more frequent word is likely a misspelling of it. The
corpus is aggregated to word counts first, so all later steps scale only with vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.gram_index import (
    MIN_WORD_LENGTH,
    GramIndexSettings,
    find_one_edit_pairs,
)
from halfstar.llm.tables import ascii_lower
from halfstar.llm.tasks import materialize_and_release
from halfstar.operators.joins import join_lookups
from halfstar.sources.scratch import materialize, release

LETTERS = "A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class VariantRules:
    """Minimum word length, word count, and frequency ratio of a canonical form to its variant."""

    min_length: int = 6
    min_count: int = 5
    form_ratio: int = 5

    def __post_init__(self) -> None:
        if self.min_length < MIN_WORD_LENGTH or self.form_ratio <= 1:
            raise ValueError(
                f"Words need {MIN_WORD_LENGTH} letters or more, and forms a ratio above 1"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `LETTERS`.

    ASCII letters are lowercased. Texts are not truncated and duplicate rows are included. Null and
    empty texts produce no rows. Other columns are ignored.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0)
    exploded = docs.select("doc_id", F.explode(tokens).alias("word"))
    return exploded.withColumn("word", ascii_lower(F.col("word")))


def count_words(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return the row count `n` of each `word` that meets the length and frequency thresholds."""
    counts = (
        occurrences.where(F.length("word") >= rules.min_length).groupBy("word").count()
    )
    return counts.toDF("word", "n").where(F.col("n") >= rules.min_count)


def _select_canonical_forms(
    words: DataFrame, pairs: DataFrame, form_ratio: int
) -> DataFrame:
    """Select the canonical form of each `word`, returning `n`, `n_near`, `form` and `form_n`."""
    orders = ("word", "n", "other", "other_n"), ("other", "other_n", "word", "n")
    directions = [
        F.struct(*[F.col(a).alias(b) for a, b in zip(order, orders[0])])
        for order in orders
    ]
    edges = pairs.select(F.inline(F.array(*directions))).unionByName(
        words, allowMissingColumns=True
    )
    candidate = F.struct((-F.col("other_n")).alias("negated_n"), "other")
    best = F.min(F.when(F.col("other_n") >= form_ratio * F.col("n"), candidate))
    return edges.groupBy("word", "n").agg(
        F.count("other").alias("n_near"),
        best.other.alias("form"),
        (-best.negated_n).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Map each `form` that is itself a variant to the `root` at the end of its chain.

    Uses pointer jumping, which doubles the distance covered in each iteration. Counts grow
    geometrically along a chain, so few iterations are needed.
    """
    edges = forms.where(F.isnotnull("form")).selectExpr("word AS form", "form AS root")
    roots = materialize(edges.withColumn("moved", F.lit(True)))
    while not roots.where("moved").isEmpty():
        with_next = join_lookups(
            roots, {"root": roots.selectExpr("form AS root", "root AS next")}
        )
        jump_exprs = "form", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
        roots, previous = materialize(with_next.selectExpr(*jump_exprs)), roots
        release(previous)
    return roots.drop("moved")


def group_variants(
    occurrences: DataFrame,
    rules: VariantRules = VariantRules(),
    settings: GramIndexSettings = GramIndexSettings(),
) -> DataFrame:
    """Group spelling variants, returning `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    `occurrences` has one row per occurrence of a `word`, as returned by `extract_words`. Two words
    are neighbours if they differ by one inserted, deleted or substituted code point. A word's `form`
    is its most frequent neighbour, provided that it is at least `form_ratio` times as frequent, and
    null otherwise. Ties go to the first in code-point order. `root` is the end of the `form` chain.

    Null words are skipped and long words are not truncated. Other columns are ignored, and empty
    input gives empty output.
    """
    words = materialize_and_release(count_words(occurrences, rules))
    forms = materialize_and_release(
        _select_canonical_forms(
            words, find_one_edit_pairs(words, settings), rules.form_ratio
        )
    )
    release(words)
    root = F.coalesce("root", "form", "word").alias("root")
    with_roots = join_lookups(forms, {"form": _resolve_roots(forms)})
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")
