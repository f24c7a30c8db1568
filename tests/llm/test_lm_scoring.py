"""Test document scoring against dictionary-based reference language models."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from indexledger.llm import queries
from indexledger.llm.lm_scoring import score_documents
from indexledger.llm.ppm import byte_ngrams, score_ngrams
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_rows, make_df

END = b"\xff"


def expected_scores(
    texts: list[str | None], train_mask: list[bool], order: int
) -> list[tuple]:
    normalized = [(text or "").encode().lower() for text in texts]
    train_texts = [text for text, is_train in zip(normalized, train_mask) if is_train]

    def extract_ngrams(text):
        padded = END * order + text + END
        return [padded[start : start + order + 1] for start in range(len(text) + 1)]

    context_counts = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text)
    ).items():
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += count

    @cache
    def log_probability(ngram):
        probability, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in context_counts[ngram[start:-1]].items()
                if b not in excluded
            }
            if counts:
                escapes = len(counts)
                probability *= counts.get(ngram[-1], escapes) / (
                    sum(counts.values()) + escapes
                )
            if ngram[-1] in counts:
                return math.log10(probability)
            excluded.update(counts)
        return math.log10(probability / (256 - len(excluded)))

    token_counts = Counter(
        token for text in train_texts for token in [*text.split(), END]
    )
    total = token_counts.total()
    rows = []
    for text in normalized:
        counts = [token_counts[token] for token in [*text.split(), END]]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(token_counts) + 1))
            for count in counts
        )
        ppm_score = sum(map(log_probability, extract_ngrams(text)))
        rows.append(
            (len(counts), sum(map(bool, counts)), total, unigram_score, ppm_score)
        )
    return rows


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    ids = [row["doc_id"] for row in corpus_rows]
    train_mask = [n is None or zlib.crc32(str(n).encode()) % 7 != 2 for n in ids]
    scores = expected_scores([row["text"] for row in corpus_rows], train_mask, order=4)
    assert_rows(
        queries.document_likelihoods(spark, corpus_dir).drop("bits_per_byte"),
        [
            (doc_id, not is_train, *row)
            for doc_id, is_train, row in zip(ids, train_mask, scores)
        ],
    )


@pytest.mark.parametrize(
    ("order", "max_broadcast", "learned"),
    [(1, 0, 20), (2, 50, 20), (3, 400, 20), (4, 10**6, 0)],
)
def test_scores_are_independent_of_broadcast_limit(
    spark, order, max_broadcast, learned
):
    texts = [
        generate_prose(n, 40, lang) for n, lang in enumerate(["en"] * 25 + ["de"] * 5)
    ] + [None]
    is_train = col("doc_id") < learned
    scored_df = score_documents(documents(spark, texts), is_train, order, max_broadcast)
    expected = expected_scores(texts, [n < learned for n in range(len(texts))], order)
    assert_rows(
        scored_df.drop("training", "bits_per_byte"),
        [(n, *r) for n, r in enumerate(expected)],
    )


def test_ppm_probabilities_sum_to_one_with_escapes_and_exclusions(spark):
    train_counts = Counter(byte_ngrams(b"abracadabra", 2).tolist())
    contexts = [int.from_bytes(context) << 8 for context in (b"ra", b"za", b"zz")]
    query_ngrams = {context + byte for context in contexts for byte in range(256)}
    counts = [
        (ngram, 1, train_counts[ngram]) for ngram in query_ngrams | set(train_counts)
    ]
    scored_df = score_ngrams(
        make_df(spark, counts, "feature long, uses long, trained long"), 2
    )
    probabilities = {row.feature: 10**row.score for row in scored_df.collect()}
    for context in contexts:
        assert sum(
            probabilities[context + byte] for byte in range(256)
        ) == pytest.approx(1)
    # "ra" is followed by "c" and END. Excluding those, "a" is followed by "b" twice and "d" once.
    assert probabilities[int.from_bytes(b"rac")] == pytest.approx(1 / (2 + 2))
    assert probabilities[int.from_bytes(b"rab")] == pytest.approx(
        2 / (2 + 2) * 2 / (3 + 2)
    )


def test_held_out_text_has_lower_bits_per_byte_in_training_language(spark):
    texts = [*(generate_prose(n, 200) for n in range(41)), generate_prose(0, 200, "fi")]
    scored_df = score_documents(documents(spark, texts), col("doc_id") < 40).filter(
        "NOT training"
    )
    same_lang_bpb, other_lang_bpb = (
        row.bits_per_byte for row in scored_df.orderBy("doc_id").collect()
    )
    assert same_lang_bpb < 3 and other_lang_bpb > 8
