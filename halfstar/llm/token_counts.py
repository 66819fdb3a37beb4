"""Token counting that skips the merge step for known single-token words.

Each vocabulary string is encoded up front to find those that produce exactly one token. Tasks
split their texts into independently encodable pre-tokens, count the single-token ones by lookup,
and run merges only on the remaining distinct pre-tokens in each block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import segment_sums
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import make_text_udf
from halfstar.llm.vocabularies import Vocabulary, read_vocabulary


@dataclass(frozen=True)
class TokenCounter:
    """A vocabulary and its verified single-token strings. Its size is independent of the corpus."""

    vocabulary: Vocabulary
    whole_tokens: pa.Array

    @classmethod
    def prove(cls, tokenizer_path: str) -> "TokenCounter":
        vocabulary = read_vocabulary(tokenizer_path)
        strings = vocabulary.strings()
        single_tokens = [
            string
            for string, n in zip(strings, vocabulary.merged_sizes(strings))
            if n == 1
        ]
        return cls(vocabulary, pa.array(single_tokens, pa.binary()))

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = self.vocabulary.pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        needs_merging = pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
        to_merge = (
            encoded.dictionary.filter(needs_merging).cast(pa.string()).to_pylist()
        )
        token_counts = np.ones(len(encoded.dictionary), np.int64)
        token_counts[np.asarray(needs_merging)] = self.vocabulary.merged_sizes(to_merge)
        # A null pre-token is a placeholder for one token that the vocabulary has already encoded.
        counts_per_pre_token = pa.array(token_counts).take(encoded.indices).fill_null(1)
        return pa.array(segment_sums(counts_per_pre_token.to_numpy(), offsets))


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns, with token counts matching the tokeniser's library.

    `tokenizer_path` is a SentencePiece `.model` or a `tokenizers` `.json` file and is only read on
    the driver. BOS and EOS tokens are not counted, and special token strings in a text follow the
    library's default behaviour. Both counts are 0 for null or empty text, and texts are never
    truncated. Rows, including duplicates, are counted independently without a shuffle, and empty
    input returns no rows. Existing columns with either name are overwritten.
    """
    spark = docs_df.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter.prove(tokenizer_path))
    count_tokens_udf = make_text_udf(
        spark, lambda texts: counter.value.count(texts), "bigint"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs_df.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf(sanitize_text())}
    )
