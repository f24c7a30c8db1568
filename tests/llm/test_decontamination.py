"""Test decontamination against brute-force alignment of every document and benchmark item."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from indexledger.llm import queries
from indexledger.llm.decontamination import (
    MIN_MATCHES,
    SEED_MASKS,
    WINDOW,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import BENCHMARK, documents, generate_prose
from tests.support import assert_rows, make_df, read_parquet


def tokens(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def overlaps(docs: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    unique_items = {
        tokens(text): item_id for item_id, text in sorted(benchmark, reverse=True)
    }
    inverted_index = defaultdict(list)
    for item_tokens, item_id in unique_items.items():
        for position, token in enumerate(item_tokens if len(item_tokens) >= 7 else ()):
            inverted_index[token].append((item_id, min(13, len(item_tokens)), position))
    rows = []
    for doc_id, text in docs:
        alignments, scores = defaultdict(list), {}
        for position, token in enumerate(tokens(text)):
            for item_id, min_matches, item_position in inverted_index.get(token, ()):
                alignments[item_id, min_matches, position - item_position].append(
                    position
                )
        for (item_id, min_matches, _), matches in alignments.items():
            if len(matches) >= min_matches:
                max_matches = max(
                    sum(0 <= pos - start < 16 for pos in matches) for start in matches
                )
                if max_matches >= min_matches:
                    scores[item_id] = max(max_matches, scores.get(item_id, 0))
        item_id = min(
            scores, key=lambda item_id: (-scores[item_id], item_id), default=None
        )
        rows.append(
            (doc_id, bool(scores), len(scores), item_id, scores.get(item_id, 0))
        )
    return rows


def test_seed_masks_cover_any_three_substitutions():
    for substitutions in combinations(range(WINDOW), WINDOW - MIN_MATCHES):
        assert any(
            all(
                bit == "0" or start + i not in substitutions
                for i, bit in enumerate(mask)
            )
            for mask in SEED_MASKS
            for start in range(WINDOW - len(mask) + 1)
        )


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    benchmark = [tuple(row.values()) for row in read_parquet(corpus_dir, "benchmark")]
    expected = overlaps(
        [(row["doc_id"], row["text"]) for row in corpus_rows], benchmark
    )
    assert_rows(queries.benchmark_overlaps(spark, corpus_dir), expected)


@pytest.mark.parametrize("block_tokens", [100, 10_000])
def test_detects_edited_passages_regardless_of_block_size(spark, block_tokens):
    rng = random.Random(0)
    benchmark = [
        (n, generate_prose(n, length))
        for n, length in enumerate([6, 7, 12, 13, 16, *[30] * 6])
    ]
    texts = []
    for doc_id in range(300):
        passages = [text.split() for _, text in rng.sample(benchmark, 2)]
        edited = [
            "new" if rng.random() < doc_id / 700 else w
            for words in passages
            for w in words
        ]
        texts.append(
            " ".join(
                [generate_prose(100 + doc_id, doc_id % 3), *edited[rng.randrange(3) :]]
            )
        )
    docs_df = documents(spark, texts)
    benchmark_df = make_df(spark, benchmark, BENCHMARK)
    expected = overlaps(list(enumerate(texts)), benchmark)
    assert {row[4] for row in expected} == {0, 7, 12, 13, 14, 15, 16}
    assert_rows(find_contamination(docs_df, benchmark_df, block_tokens), expected)


def test_match_allows_three_substitutions_but_not_four(spark):
    item = "a b c d e f g h i j k l m n o p"
    texts = [
        "A, b; c X e f g X i j k X m n o p!",
        "a b c X e f g X i j k X m n X p",
        "z z d e f g h i j k l m n o p z",
        "z z z e f g h i j k l m n o p z",
    ]
    clean_df = drop_contaminated(
        documents(spark, texts), make_df(spark, [(1, item)], BENCHMARK)
    )
    assert_rows(clean_df.select("doc_id"), [(1,), (3,)])
