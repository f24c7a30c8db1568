"""Test line deduplication against an in-memory inverted index from lines to document IDs."""

import hashlib
import random
from collections import defaultdict

from indexledger.llm import queries
from indexledger.llm.line_dedup import drop_duplicate_lines, keep_bitmaps
from tests.llm.corpus import BOILERPLATE, document, documents, generate_prose
from tests.support import assert_rows


def remove_shared_lines(rows: list[dict]) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if len(normalize(line)) >= 40 and row["doc_id"] is not None:
                doc_ids_by_line[normalize(line)].add(row["doc_id"])
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    results = []
    for row in rows:
        lines, doc_id = (row["text"] or "").split("\n"), row["doc_id"]
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, len(lines), len(lines) - len(retained), "\n".join(retained))
        )
    return results


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in remove_shared_lines(corpus_rows)
    ]
    assert_rows(queries.shared_lines(spark, corpus_dir).drop("keep_bitmap"), expected)


def test_dedup_requires_forty_characters_and_five_documents(spark):
    short = "é" * 39
    rare = "r" * 40
    common = "É" + "c" * 39
    texts = [f"{short}\n{rare}\n\t{common.upper()} \n{common}\nend"] * 4
    texts += [f"{short}\n{common}\n{common}", common.lower()]
    deduped_df = drop_duplicate_lines(documents(spark, texts)).select(
        "doc_id", "text", "n_chars"
    )
    expected = [f"{short}\n{rare}\nend"] * 4 + texts[4:]
    assert_rows(deduped_df, [(n, text, len(text)) for n, text in enumerate(expected)])


def test_splitting_hot_keys_preserves_results(spark):
    rng = random.Random(0)
    four_doc_line = generate_prose(1, 12)
    five_doc_line = generate_prose(2, 12)
    rows = [
        document(n, f"{generate_prose(n % 200, 12)}\n{BOILERPLATE}") for n in range(900)
    ]
    rows += [document(1000 + n, "\n".join([four_doc_line] * 400)) for n in range(4)]
    rows += [
        document(2000 + n, "\n".join(rng.choices([five_doc_line, ""], k=900)))
        for n in range(5)
    ]
    expected = [
        (doc_id, deduped_text) for doc_id, *_, deduped_text in remove_shared_lines(rows)
    ]
    assert_rows(
        drop_duplicate_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_keeps_hot_line_below_min_document_frequency(spark):
    assert keep_bitmaps(
        documents(spark, ["\n".join([BOILERPLATE] * 500)] * 4)
    ).isEmpty()


def test_bitmaps_are_run_encoded_with_single_range_sort(spark, capsys):
    texts = ["\n".join(["a", "b", *[BOILERPLATE] * 3, "c", BOILERPLATE])] * 5
    bitmaps_df = keep_bitmaps(documents(spark, texts))
    expected = [(doc_id, [2, 5, 6, 7]) for doc_id in range(4)]
    assert_rows(bitmaps_df.select("doc_key.doc_id", "keep_bitmap"), expected)
    bitmaps_df.explain()
    subplan = (
        capsys.readouterr().out.partition("Window")[2].partition("rangepartitioning")[0]
    )
    assert (subplan.count("Exchange"), subplan.count("Sort ")) == (1, 1)
