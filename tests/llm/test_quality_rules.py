"""Test quality metrics against a reference implementation and thresholds on synthetic groups."""

import math
import random
import re
from collections import Counter

import pytest

from indexledger.llm import queries
from indexledger.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from indexledger.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tests.llm.corpus import document, documents, generate_prose
from tests.support import assert_rows, make_df, read_parquet

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def base_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def prose_with_pipes(seed: int) -> str:
    return generate_prose(seed, 60).replace(" ", "| ", 30)


def test_counts_match_reference_implementation(spark, corpus_dir, corpus_rows):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [(row["doc_id"], *base_counts(row["text"] or "")) for row in corpus_rows]
    assert_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_verdicts_match_labels(spark, sample_dir):
    verdicts = (
        queries.quality_verdicts(spark, sample_dir).filter("n_words >= 20").collect()
    )
    kept_by_id = {row.doc_id: row.kept for row in verdicts}
    labels = [
        row for row in read_parquet(sample_dir, "labels") if row["doc_id"] in kept_by_id
    ]

    def compute_pass_rate(quality, toxic):
        ids = [
            r["doc_id"]
            for r in labels
            if (r["quality"], r["toxic"]) == (quality, toxic)
        ]
        return sum(map(kept_by_id.get, ids)) / len(ids)

    assert compute_pass_rate(quality=1, toxic=0) >= 0.98
    assert compute_pass_rate(quality=0, toxic=0) <= 0.05


def test_thresholds_are_computed_per_source(spark):
    rows = [document(n, prose_with_pipes(n), source="tables") for n in range(60)]
    rows += [
        document(100 + n, generate_prose(n, 60), source="news") for n in range(300)
    ]
    rows += [
        document(500 + n, prose_with_pipes(n), "de", f"small{n % 6}") for n in range(60)
    ]
    outlier_candidates = [
        document(900, prose_with_pipes(900), source="news"),
        document(901, prose_with_pipes(901), source="too small to judge by itself"),
        document(902, prose_with_pipes(902), lang="too small as well", source=None),
    ]
    rejected_df = evaluate_quality(
        documents(spark, rows + outlier_candidates), QualityRules(fence=0.0)
    )
    rejected_df = rejected_df.filter("array_contains(failed_rules, 'symbols')").select(
        "doc_id"
    )
    # Over 25% of all documents contain pipes, but under 25% of the English ones do.
    assert_rows(rejected_df, [(900,), (901,)])


def test_each_rule_rejects_matching_low_quality_text(spark):
    lines = [generate_prose(n, 3) for n in range(20)]
    # One synthetic low-quality document per rule.
    bad_texts = {
        "word_length": " ".join(word * 5 for word in generate_prose(1000, 60).split()),
        "symbols": prose_with_pipes(1001),
        "duplicate_lines": "\n".join(f"{line}\nhome page" for line in lines),
        "repeated_words": f"{generate_prose(1002, 14)} {generate_prose(1003, 72)} {generate_prose(1002, 14)}",
        "doubled_words": " ".join(
            f"{word} {word}" for word in generate_prose(1006, 30).split()
        ),
        "capitals": generate_prose(1004, 60).upper(),
        "blocked_words": f"{generate_prose(1005, 60)} Idiot, you stupid one",
    }
    docs = documents(
        spark, [*bad_texts.values(), *(generate_prose(n, 20 + n) for n in range(80))]
    )
    failed_df = (
        evaluate_quality(docs)
        .filter("NOT kept")
        .select("doc_id", "failed_rules", "base_failed")
    )
    assert_rows(
        failed_df, [(doc_id, [rule], False) for doc_id, rule in enumerate(bad_texts)]
    )
    assert_rows(drop_low_quality(docs), docs.filter(f"doc_id >= {len(bad_texts)}"))


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(0)
    values = [0.0] * 300 + [rng.lognormvariate(0, 6) for _ in range(2700)]
    df = make_df(
        spark, [(n % 7, v) for n, v in enumerate([*values, None])], "part int, v double"
    )
    merged_df = merge_sketches(build_sketches(df, ["part"], "v"), [])
    assert_rows(merged_df, build_sketches(df, [], "v"))

    probabilities = {f"q{n}": n / 20 for n in range(1, 21)}
    estimates = estimate_quantiles(merged_df, [], probabilities).first()
    assert estimates.n_values == len(values)
    for name, probability in probabilities.items():
        exact = sorted(values)[math.ceil(round(probability * len(values), 6)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR * 1.001)
