"""Document quality filtering by count-based rules and distance from per-language distributions.

Each document gets two histograms: one of character classes and one of its language's most common
words, with a dedicated bin for symbol-only words. A language's vocabulary and reference histograms
(the sums over its texts) both come from texts that pass the base rules. Each group of duplicates or
near-duplicates counts as one text, so repeated templates cannot skew the reference. Numeric tables,
symbol noise, menus, all-caps text and keyword lists have a large Jensen-Shannon distance from the
reference, as does text in another language. Texts are scanned twice and never shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.reference_texts import build_vocabularies, select_representatives
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import materialize_and_release, make_text_udf
from halfstar.llm.text_measures import (
    CHARACTER_CLASSES,
    COUNT_COLUMNS,
    HISTOGRAM_COLUMNS,
    SYMBOL_WORDS_COLUMN,
    measure_texts,
    sketch_texts,
)
from halfstar.operators.joins import join_lookups
from halfstar.sources.scratch import materialize, release

# Characters of the same class occur in runs (e.g. phone numbers), so treat this many characters as
# one independent sample.
CHARACTERS_PER_SAMPLE = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the two distances, which range from 0 to 1.

    A histogram is evaluated only if it covers at least `min_class_chars` characters or
    `min_common_words` words, and a language needs `min_reference_texts` texts to have a reference.
    Short texts have more sampling noise, so the thresholds are raised by `noise_allowance` times
    the expected divergence of a random sample of the same size.

    That allowance grows with the number of bins, so the word threshold is also applied to a
    three-bin histogram: common words, symbol-only words and all others. With the defaults, a text
    of 50 or more words with no common words is therefore rejected, provided that common words make
    up at least a fifth of its language.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    vocabulary_size: int = 32
    min_class_chars: int = 100
    min_common_words: int = 50
    min_reference_texts: int = 10
    max_class_distance: float = 0.25
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | is_repetitive


def _content_key() -> Column:
    """Return a key for each distinct text in a language, as a struct so joins are null-safe."""
    return F.struct("lang", F.xxhash64("text").alias("hash")).alias("content")


def _select_reference_texts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Deduplicate the texts that pass the base rules, using `select_representatives`."""
    schema = "n_words bigint, n_repeat_words bigint, bands array<bigint>, favourites array<string>"
    sketch_batch = partial(sketch_texts, repeat_window=rules.repeat_window)
    sketch = make_text_udf(docs.sparkSession, sketch_batch, schema)(
        sanitize_text()
    ).alias("sketch")
    sketches = materialize(docs.select(_content_key(), sketch))
    valid_sketches = sketches.where(~_fails_base_rules(F.col("sketch"), rules))
    representatives = materialize_and_release(
        select_representatives(valid_sketches.select("content", "sketch.*"))
    )
    release(sketches)
    return representatives


def _word_bins(metrics: Column) -> Column:
    """Build the word histogram: one bin per common word, then symbol-only words, then the rest."""
    word_counts = metrics.words
    n_symbol_words = metrics[SYMBOL_WORDS_COLUMN]
    common_counts = F.slice(word_counts, 1, F.size(word_counts) - 1)
    return F.concat(
        common_counts,
        F.array(n_symbol_words, F.element_at(word_counts, -1) - n_symbol_words),
    )


def _build_profiles(
    docs: DataFrame, passthrough_cols: str, vocabularies: DataFrame, rules: QualityRules
) -> DataFrame:
    """Materialize counts, histograms and `base_failed`, with `passthrough_cols` nested in `row`."""
    fields = [f"{name} bigint" for name in COUNT_COLUMNS] + [
        f"{n} array<bigint>" for n in HISTOGRAM_COLUMNS
    ]
    fields.append(f"{SYMBOL_WORDS_COLUMN} bigint")
    measure_batch = partial(measure_texts, repeat_window=rules.repeat_window)
    measure_udf = make_text_udf(docs.sparkSession, measure_batch, ", ".join(fields))
    rows = docs.select(F.struct(passthrough_cols).alias("row"), "text", "lang")
    metrics_df = join_lookups(rows, {"lang": vocabularies}).select(
        "row",
        "lang",
        _content_key(),
        measure_udf(sanitize_text(), "vocabulary").alias("measures"),
    )
    profiles = metrics_df.select(
        "row",
        "lang",
        "content",
        *[f"measures.{name}" for name in (*COUNT_COLUMNS, "classes")],
        _word_bins(F.col("measures")).alias("words"),
        _fails_base_rules(F.col("measures"), rules).alias("base_failed"),
    )
    return materialize(profiles)


def _bin_sums(histogram_col: str, n_bins: int) -> Column:
    sums = F.array(*[F.sum(F.get(histogram_col, index)) for index in range(n_bins)])
    return F.array_compact(sums)


def _build_reference_histograms(
    profiles: DataFrame, reference_texts: DataFrame, rules: QualityRules
) -> DataFrame:
    """Aggregate `reference_texts` by `lang` into `n_texts`, `usual_classes` and `usual_words`."""
    histograms = (
        profiles.where("NOT base_failed")
        .select("content", "lang", *HISTOGRAM_COLUMNS)
        .distinct()
    )
    references = (
        histograms.join(reference_texts.select("content").hint("merge"), "content")
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_texts"),
            _bin_sums("classes", len(CHARACTER_CLASSES)).alias("usual_classes"),
            _bin_sums("words", rules.vocabulary_size + 2).alias("usual_words"),
        )
    )
    return materialize_and_release(references)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Compute the base-2 distance between two count arrays; null if either is null or all zero."""

    def to_probabilities(values: Column) -> Column:
        def divide(total: Column) -> Column:
            return F.transform(values, lambda value: F.try_divide(value, total))

        return F.aggregate(
            values, F.lit(0.0), lambda total, value: total + value, divide
        )

    def divergence(p: Column, q: Column) -> Column:
        mean = (p + q) / 2
        kl_terms = (
            F.when(prob == 0, 0.0).otherwise(prob * F.log2(prob / mean))
            for prob in (p, q)
        )
        return sum(kl_terms) / 2

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    to_probabilities(counts), to_probabilities(reference), divergence
                )
            )
        )
    )


def _exceeds_distance_limit(
    distance_col: str, histogram_col: str, limit: float, allowance: float
) -> Column:
    """Check whether a distance exceeds `limit` after allowing for sampling noise.

    A random sample of n items over k bins diverges by about (k - 1) / (8 n ln 2) bits.
    """
    noise = F.try_divide(
        F.size(histogram_col) - 1, 8 * math.log(2) * _array_sum(F.col(histogram_col))
    )
    return F.coalesce(
        F.col(distance_col) ** 2 > limit**2 + allowance * noise, F.lit(False)
    )


def _collapse_common_word_bins(word_counts: Column) -> Column:
    """Merge all common-word bins of a word histogram into one."""
    common_counts = F.slice(word_counts, 1, F.size(word_counts) - 2)
    return F.concat(F.array(_array_sum(common_counts)), F.slice(word_counts, -2, 2))


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_cols: str,
    rules: QualityRules,
    trusted: DataFrame | None,
) -> DataFrame:
    reference_texts = _select_reference_texts(
        docs if trusted is None else trusted, rules
    )
    vocabularies = materialize(
        build_vocabularies(reference_texts, rules.vocabulary_size)
    )
    profiles = _build_profiles(docs, passthrough_cols, vocabularies, rules)
    reference_profiles = (
        profiles
        if trusted is None
        else _build_profiles(trusted, "lang", vocabularies, rules)
    )
    references = _build_reference_histograms(reference_profiles, reference_texts, rules)

    pooled_classes = _bin_sums("usual_classes", len(CHARACTER_CLASSES))
    has_enough_texts = F.sum("n_texts") >= rules.min_reference_texts
    fallback_classes = references.agg(F.when(has_enough_texts, pooled_classes)).first()[
        0
    ]
    lang_references = references.where(F.col("n_texts") >= rules.min_reference_texts)
    reference_classes = F.coalesce(
        "usual_classes", F.lit(fallback_classes).cast("array<bigint>")
    )
    distances = {
        "class_distance": F.when(
            _array_sum(F.col("classes")) >= rules.min_class_chars,
            jensen_shannon_distance(F.col("classes"), reference_classes),
        ),
        "word_distance": F.when(
            F.col("n_words") >= rules.min_common_words,
            jensen_shannon_distance(F.col("words"), F.col("usual_words")),
        ),
    }
    kind_counts = _collapse_common_word_bins(F.col("words"))
    kind_distance = F.when(
        F.col("n_words") >= rules.min_common_words,
        jensen_shannon_distance(
            kind_counts, _collapse_common_word_bins(F.col("usual_words"))
        ),
    )
    class_allowance = rules.noise_allowance * CHARACTERS_PER_SAMPLE
    is_rejected = (
        F.col("base_failed")
        | _exceeds_distance_limit(
            "class_distance", "classes", rules.max_class_distance, class_allowance
        )
        | _exceeds_distance_limit(
            "word_distance", "words", rules.max_word_distance, rules.noise_allowance
        )
        | _exceeds_distance_limit(
            "kind_distance", "kinds", rules.max_word_distance, rules.noise_allowance
        )
    )
    scored_df = join_lookups(profiles, {"lang": lang_references}).withColumns(
        {**distances, "kinds": kind_counts, "kind_distance": kind_distance}
    )
    return scored_df.select(
        "row", *COUNT_COLUMNS, "base_failed", (~is_rejected).alias("kept"), *distances
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics and a keep-or-drop decision for each input row.

    Returns `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `class_distance` and `word_distance`.

    `word_chars` counts the code points in words, `n_symbols` those in `#*$%&|<>`, `n_dup_lines` the
    lines that contain a word and duplicate an earlier line, and `n_repeat_words` the words in
    windows that occur more than once. `base_failed` means too few words or too many repeated ones,
    which includes null and empty texts. Texts are not truncated, and duplicate rows get the same
    result. Other columns are ignored, and empty input returns no rows.

    References are built from `trusted` if given, otherwise from `docs`. A distance is null, and
    never causes rejection, if the text is too short or has no reference. If `lang` is null or too
    rare to have its own reference, only character classes are compared, against the whole corpus.
    """
    results = _apply_quality_rules(docs, "doc_id", rules, trusted)
    return results.select("row.doc_id", *results.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns.

    Rows are materialized alongside their metrics. This costs one copy in scratch storage, and only
    sketches and histograms are shuffled.
    """
    return _apply_quality_rules(docs, "*", rules, trusted).where("kept").select("row.*")
