"""Score documents by their likelihood under language models trained on the corpus.

Noise, other languages and encoded data need many more bits per byte than the corpus's prose.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, log10
from xxhash import xxh3_64_intdigest

from indexledger.llm.documents import text_bytes
from indexledger.llm.feature_sums import WeightTable, count_features, sum_weights
from indexledger.llm.ppm import byte_ngrams, score_ngrams
from indexledger.session import materialize, repartition_if_small


def score_documents(
    docs: DataFrame, training: Column, order: int = 4, max_broadcast: int = 1_000_000
) -> DataFrame:
    """Train on documents where `training` is true and score all documents, ignoring ASCII case.

    In addition to `doc_id` and `training`, the output has:

    - `score`: the log10 probability of the text's bytes and end-of-text marker under a PPM model
      with `order` bytes of context. `bits_per_byte` expresses the same value as a code length.
    - `base_score`: the log10 probability of the text's `n_tokens` tokens under a unigram model with
      add-one smoothing. Tokens are the words split on ASCII whitespace, identified by a 64-bit
      hash, plus an end-of-text marker. `n_known` of them occur in the training texts, which contain
      `train_tokens` tokens in total.

    A null or empty text consists of just the end-of-text marker. Duplicate rows each count towards
    training. With no training texts, all bytes are equally likely. Neither model is pruned:
    `max_broadcast` only limits how many entries per model are broadcast rather than joined.
    """
    is_training = coalesce(training, lit(False)).alias("training")
    texts = repartition_if_small(
        docs.select("doc_id", is_training, text_bytes().alias("text"))
    )

    def extract_ngrams(text: bytes) -> np.ndarray:
        return byte_ngrams(text.lower(), order)

    ngram_counts = materialize(count_features(texts, extract_ngrams), "gram-counts")
    byte_model = materialize(score_ngrams(ngram_counts, order), "byte-model")
    word_counts = materialize(count_features(texts, _token_hashes), "word-counts")
    train_tokens, vocab_size = word_counts.selectExpr(
        "zeroifnull(sum(trained))", "count_if(trained > 0)"
    ).first()
    word_model = word_counts.select(
        "feature",
        "uses",
        lit(1).alias("n_tokens"),
        (col("trained") > 0).cast("int").alias("n_known"),
        log10((col("trained") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
    models = [
        WeightTable(_token_hashes, word_model),
        WeightTable(extract_ngrams, byte_model),
    ]
    return sum_weights(
        texts.withColumn("n_bytes", length("text")), models, max_broadcast
    ).select(
        "doc_id",
        "training",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") / math.log10(2) / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _token_hashes(text: bytes) -> np.ndarray:
    """Hash each word of a text, followed by an empty token as the end-of-text marker."""
    words = [*text.lower().split(), b""]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
