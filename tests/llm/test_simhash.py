"""Test SimHash clustering and the anchor-point join against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from indexledger.llm import queries
from indexledger.llm.anchor_points import find_hamming_pairs
from indexledger.llm.simhash import drop_near_duplicates
from tests.llm.corpus import document, documents, generate_prose
from tests.support import assert_rows, make_df


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle), 42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    fingerprints = [(row["doc_id"], simhash(row["text"])) for row in corpus_rows]
    clusters = {value: {value} for _, value in fingerprints}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = []
    for doc_id, value in fingerprints:
        ids = [
            member
            for member, fp in fingerprints
            if fp in clusters[value] and member is not None
        ]
        expected.append((doc_id, f"{value:016x}", min(ids, default=None)))
    assert_rows(queries.near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(1 << bit for bit in range(64))]
    values += [rng.getrandbits(64) for _ in range(30)]
    for _ in range(400):
        flipped_bits = rng.sample([*range(64), 0, 0, 63], rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in set(flipped_bits)))
    signed = {value: value - (value >> 63 << 64) for value in values}
    pairs = find_hamming_pairs(
        make_df(spark, zip(signed.values()), "v long"), "v", distance
    ).collect()
    expected = [
        (a, b) for a, b in combinations(signed, 2) if (a ^ b).bit_count() <= distance
    ]
    assert_rows(
        map(sorted, pairs), [sorted(map(signed.get, pair)) for pair in expected]
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    original = generate_prose(1, 3000)
    other = generate_prose(2, 50)
    edited = f"{original.title()} indeed"
    assert (simhash(original) ^ simhash(edited)).bit_count() <= 2
    texts = [
        (7, original),
        (3, edited),
        (None, original),
        (5, other),
        (5, other),
        (None, "alone"),
    ]
    rows = [
        document(*row)
        for row in (*texts, (5, generate_prose(3, 50)), (8, None), (9, " "))
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text"),
        [
            (3, edited),
            (5, other),
            (5, generate_prose(3, 50)),
            (None, "alone"),
            (8, None),
        ],
    )
