"""Corpus operators exposed as named queries taking (spark, data_dir), with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import warc
from halfstar.llm.conversations import Repair
from halfstar.llm.embedding_dedup import group_similar_embeddings
from halfstar.llm.language_id import LanguageModel
from halfstar.llm.mixing import Mix, round_robin_weights
from halfstar.llm.packing import pack_pieces, pack_tokens
from halfstar.llm.quality import evaluate_quality
from halfstar.llm.secret_scan import PATTERNS, find_secrets
from halfstar.llm.simhash import simhash_groups
from halfstar.llm.spelling import VariantRules, group_variants, extract_words
from halfstar.llm.suffix_dedup import remove_repeated_substrings
from halfstar.llm.tables import read_corpus
from halfstar.llm.token_counts import count_tokens
from halfstar.llm.token_pieces import tokenize_into_pieces
from halfstar.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from halfstar.sources.scratch import output_folder, scratch_path, scratch_scope

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    classified_df = classify_urls(
        read_corpus(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over 3-word shingles differ by at most 2 bits."""
    groups = simhash_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to indexed WARC archives and return the records read back from them."""
    indexed_dir = output_folder(spark, out_dir)
    with scratch_scope(spark):
        staging_dir = scratch_path(spark, "archives")
        warc.write_archives(read_corpus(spark, data_dir, "pages"), staging_dir)
        first_failure = (
            warc.normalise_archives(spark, staging_dir, indexed_dir)
            .dropna(subset="error")
            .first()
        )
    if first_failure:
        raise OSError(f"{first_failure.archive} is damaged: {first_failure.error}")
    records = warc.read_archives(spark, indexed_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
              THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and distance from its language's reference."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a 5:2:1 mix of the sources."""
    docs = read_corpus(spark, data_dir, "documents")
    return Mix.plan(docs, round_robin_weights(*SOURCE_WEIGHTS)).selection()


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98."""
    return group_similar_embeddings(read_corpus(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarize the result for each document."""
    return remove_repeated_substrings(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents with more than 4096."""
    docs = read_corpus(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with a digest of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words in the corpus under much more frequent words at edit distance 1."""
    rules = VariantRules()
    docs = read_corpus(spark, data_dir, "documents")
    return group_variants(extract_words(docs, rules.min_length), rules)


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversation turns after the minimum-cost edits that make roles alternate."""
    return Repair.of(read_corpus(spark, data_dir, "conversations")).turns()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and apply it to all of them."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.identify(
        docs.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the `packing_manifest` rows with their token `ids`, arranged by sequence."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS
    )
    packed = pack_tokens(
        pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    return packing_manifest(read_corpus(spark, data_dir, "documents"))
