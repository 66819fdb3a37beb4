"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of `docs`, including any extra ones. Every stage handles texts of any
length without truncation, and returns no rows for empty input.

    python corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.mixing import Mix, round_robin_weights
from halfstar.llm.quality import drop_low_quality
from halfstar.llm.queries import SOURCE_WEIGHTS, training_sequences
from halfstar.llm.secret_scan import redact_secrets
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tables import read_corpus
from halfstar.operators.sizing import repartition_if_small
from halfstar.session import build_session
from halfstar.sources.files import file_fingerprint
from halfstar.sources.scratch import output_folder
from halfstar.sources.store import PendingSnapshot, Store

ROW_COUNT_KEY = "rows"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language.

    Null and empty texts are dropped. Without a `lang`, only a text's character classes are
    compared. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster of SimHash fingerprints within Hamming distance 2.

    Null and empty texts form one cluster. Null ids sort last, ties on the id are broken by a hash
    of the text, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute `n_chars`.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and a null text has
    a null `n_chars`.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Upsampled documents keep their ids.

    Null is treated as its own source. Null and blank texts are dropped, and identical rows get the
    same sampling decision.
    """
    return Mix.plan(docs, round_robin_weights(*SOURCE_WEIGHTS)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every document, including duplicates, into sequences.

    Each row is a chunk with its token `ids`. A sequence's rows are contiguous and ordered by
    `offset`. A null or empty text yields only the end token. Rows with null ids are kept, and other
    columns are dropped.
    """
    return training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage publishes Parquet to its own subfolder of `out_dir` (by default, the shared scratch
    folder), which the next stage reads. A rerun into the same folder skips stages that already
    completed on the same input files.
    """

    def write_stage(stage: Stage, docs: DataFrame, pending: PendingSnapshot) -> None:
        pending.write(ROW_COUNT_KEY, stage(spark, docs, sf_dir))

    out_dir = output_folder(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    input_id = file_fingerprint(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        snapshot = Store(spark, f"{out_dir}/{name}").publish(
            partial(write_stage, stage, docs), input_id
        )
        docs, input_id = (
            repartition_if_small(snapshot.read(ROW_COUNT_KEY)),
            snapshot.identity,
        )
    return snapshot.read(ROW_COUNT_KEY)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("sf_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the output of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.sf_dir, arguments.out_dir)
