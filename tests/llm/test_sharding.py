"""Test that sharding assigns each row once, balances shard sizes and preserves the source mix."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from indexledger.llm import queries
from indexledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import document, documents, edge_case_documents
from tests.support import assert_rows

MIXTURE = {"crawl": 1200, "books": 500, "code": 240, None: 63}


@pytest.fixture
def docs(spark):
    sources = Counter(MIXTURE).elements()
    return documents(
        spark, [document(n, "same", source=name) for n, name in enumerate(sources)]
    )


def test_report_assigns_each_row_once_to_balanced_shards(
    spark, corpus_dir, corpus_rows
):
    actual = queries.mixed_shards(spark, corpus_dir).collect()
    texts = [(row["doc_id"], (row["text"] or "").encode()) for row in corpus_rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows([(*row[:4], row.grown_shard) for row in actual], expected)
    slots = [
        sorted(row.slot for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    sizes = list(map(len, slots))
    assert sum(sizes) == len(actual) and max(sizes) - min(sizes) <= 1


def test_shards_and_batches_preserve_source_mixture(docs):
    rows = assign_shards(docs, 7).orderBy("shard", "slot").collect()
    subsets = [[row for row in rows if row.shard == shard] for shard in range(7)]
    subsets += [rows[start : start + 50] for start in range(0, len(rows), 37)]
    for subset in subsets:
        counts = Counter(row.source for row in subset)
        for source, size in MIXTURE.items():
            assert counts[source] == pytest.approx(
                len(subset) * size / len(rows), abs=2
            )


def test_order_depends_on_seed_but_not_partitioning(docs):
    def get_ordered_ids(df, seed):
        rows = assign_shards(df, 3, seed).orderBy("shard", "slot").collect()
        return [row.doc_key.doc_id for row in rows]

    baseline = get_ordered_ids(docs, seed=1)
    assert baseline == get_ordered_ids(docs.repartition(5), seed=1)
    assert sum(map(int.__eq__, baseline, get_ordered_ids(docs, seed=2))) < 20


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = edge_case_documents()
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    written = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written += shard_rows
    columns = ("doc_id", "source", "text")
    assert_rows(
        *([[row[name] for name in columns] for row in side] for side in (written, rows))
    )
