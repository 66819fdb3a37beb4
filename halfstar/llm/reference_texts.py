"""Select reference texts and vocabularies for each language without bias from duplicates.

Both steps use a small sketch of each text: its `content` key (a struct of `lang` and `hash`), the
keys of its MinHash `bands`, and its frequent words (`favourites`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.tasks import materialize_and_release
from halfstar.operators.ranking import top_k_per_group


def select_representatives(sketches: DataFrame) -> DataFrame:
    """Return `content` and `favourites` for one text per (near-)duplicate group in each language.

    A text is selected if it has the minimum hash in all of its bands. This is computed with two
    aggregations, so even the largest group is reduced to one row per task before the shuffle.
    A text too short to have bands forms its own group.
    """
    bands = F.when(F.size("bands") > 0, F.col("bands")).otherwise(
        F.array("content.hash")
    )
    band_members = sketches.select(
        "content.*", F.size(bands).alias("n"), F.explode(bands).alias("band")
    )
    band_minima = band_members.groupBy("lang", "band").agg(
        F.min("hash").alias("hash"), F.min_by("n", "hash").alias("n")
    )
    min_band_counts = band_minima.groupBy(
        F.struct("lang", "hash").alias("content"), "n"
    ).count()
    representative_keys = (
        min_band_counts.where("count = n").select("content").hint("merge")
    )
    return (
        sketches.select("content", "favourites")
        .distinct()
        .join(representative_keys, "content")
    )


def build_vocabularies(texts: DataFrame, vocabulary_size: int) -> DataFrame:
    """Build a `vocabulary` per `lang` of the top `vocabulary_size` words by document frequency.

    Each text counts once per word in its `favourites`, regardless of its length. Ties are broken
    lexicographically. The selected words are sorted and joined with spaces. Null languages and
    languages with no `favourites` are omitted.
    """
    words = texts.select("content.lang", F.explode("favourites").alias("word")).dropna()
    # Materialize so that the number of tasks emitting partial top-k results fits the data size.
    doc_frequencies = materialize_and_release(words.groupBy("lang", "word").count())
    top_words = top_k_per_group(
        doc_frequencies, "lang", [F.desc("count"), "word"], vocabulary_size
    )
    vocabulary = F.array_join(F.sort_array(F.collect_list("word")), " ")
    return top_words.groupBy("lang").agg(vocabulary.alias("vocabulary"))
