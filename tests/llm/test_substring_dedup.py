"""Test substring deduplication and its suffix array against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from indexledger.llm import queries
from indexledger.llm.phrases import PhraseConfig
from indexledger.llm.substring_dedup import remove_repeats
from indexledger.llm.suffix_array import END, sort_suffixes
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_rows, make_df


def removed_spans(texts: list[bytes], width: int) -> list[list[tuple[int, int]]]:
    def hash_windows(text):
        return (
            hash(text[start : start + width]) for start in range(len(text) - width + 1)
        )

    hash_counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        spans.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return spans


def rest(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    texts = [(row["text"] or "").encode() for row in corpus_rows]
    expected = []
    for row, text, spans in zip(corpus_rows, texts, removed_spans(texts, 400)):
        deduped = rest(text, spans)
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (row["doc_id"], len(text), len(text) - len(deduped), len(spans), digest)
        )
    assert_rows(queries.repeated_substrings(spark, corpus_dir).drop("spans"), expected)


@pytest.mark.parametrize("width", [4, 13, 40])
def test_removes_exact_repeated_spans_from_spliced_and_periodic_texts(spark, width):
    rng = random.Random(width)
    alphabet = "abcdefghijklmnopqrstuvwxyzé" if width < 8 else "abcé"
    texts = ["".join(rng.choices(alphabet, k=6 * width)) for _ in range(20)]
    for _ in range(150):
        source = rng.choice(texts)
        start = rng.randrange(3 * width)
        substring = source[start : start + rng.randint(width - 3, 2 * width)]
        periodic = "".join(rng.choices(alphabet, k=rng.randint(1, 5))) * rng.randint(
            0, width
        )
        parts = [
            substring,
            periodic,
            *("".join(rng.choices(alphabet, k=width)) for _ in range(2)),
        ]
        texts.append("".join(rng.sample(parts, rng.randint(1, 4))))
    encoded = [text.encode() for text in texts]
    actual = remove_repeats(documents(spark, texts), width).orderBy("doc_id").collect()
    for row, text, spans in zip(
        actual, encoded, removed_spans(encoded, width), strict=True
    ):
        assert ([tuple(span) for span in row.spans], row.kept) == (
            spans,
            rest(text, spans),
        )


def test_repeat_must_reach_min_length_within_one_document(spark):
    short, exact, split = (generate_prose(seed, 100)[:400] for seed in range(3))
    texts = [
        f"1{short[:399]}2",
        f"3{short[:399]}4",
        f"5{exact}6",
        f"77{exact}",
        split[:200],
    ]
    result_df = remove_repeats(documents(spark, [*texts, split[200:], split])).filter(
        "size(spans) > 0"
    )
    assert_rows(
        result_df.selectExpr("doc_id", "inline(spans)"), [(2, 1, 401), (3, 2, 402)]
    )


@pytest.mark.parametrize("depth", [3, 20])
def test_suffix_order_and_lcp_are_correct_up_to_depth(spark, depth):
    rng = random.Random(depth)
    strings = [rng.choices([END, 1, 2, 7], [1, 20, 9, 1], k=size) for size in range(40)]
    strings += [[5] * 30, strings[-1], strings[-1]]
    prefixes = {
        (string_id, position): [*symbols, END][
            position : [*symbols, END].index(END, position)
        ][:depth]
        for string_id, symbols in enumerate(strings)
        for position in range(len(symbols))
    }
    df = make_df(spark, enumerate(strings), "string long, symbols array<long>")
    actual = sort_suffixes(df, depth).collect()

    ranked = sorted(
        (row.rank, row.string, row.position) for row in actual if row.rank is not None
    )
    assert [prefixes[row[1:]] for row in ranked] == sorted(prefixes.values())
    max_lcp = Counter()
    for row in actual:
        max_lcp[row.string, row.position] = max(
            max_lcp[row.string, row.position], row.shared
        )
    for key, prefix in prefixes.items():
        others = (other for other_key, other in prefixes.items() if other_key != key)
        assert max_lcp[key] == max(
            len(commonprefix([prefix, other])) for other in others
        )


def test_phrase_boundaries_are_shift_invariant():
    config = PhraseConfig(400)
    text = generate_prose(0, 30_000).encode()
    full = config.parse(text)
    tail = config.parse(text[1234:])
    shifted = tail.anchors + 1234
    assert np.array_equal(full.anchors[full.anchors > 1634], shifted[shifted > 1634])
    assert (
        0 < np.diff(full.anchors).min() <= np.diff(full.anchors).max() <= config.stretch
    )
