"""Test the corpus pipeline: individual stages on edge cases, and all five stages end to end."""

import pytest

import corpus_pipeline
from indexledger.llm.queries import read_corpus_table
from tests.llm.corpus import (
    BENCHMARK,
    BOILERPLATE,
    DOCUMENTS,
    QUESTION,
    document,
    generate_prose,
)
from tests.support import write_parquet


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", list(dict(corpus_pipeline.STAGES))[:-1])
def test_stage_preserves_input_schema(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    docs = read_corpus_table(spark, data_dir)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    before = docs.collect()
    after = result_df.collect()
    assert {row for row in before if row.doc_id in range(3, 40)} <= set(after)
    assert {row[:1] + row[5:] for row in after} <= {row[:1] + row[5:] for row in before}
    assert (len(after) == len(before)) == (name == "line_dedup" or not before)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = dict(enumerate(generate_prose(n, 60) for n in range(30)))
    texts |= {
        100: None,
        101: "too short",
        102: generate_prose(102, 60).replace(" ", "### "),
    }
    # These become duplicates only after the boilerplate line is removed.
    texts |= {
        200: generate_prose(200, 25),
        201: f"{generate_prose(200, 25)}\n{BOILERPLATE}",
    }
    texts |= {n: f"{generate_prose(n, 25)}\n{BOILERPLATE}" for n in range(202, 206)}
    texts |= {
        300: texts[0],
        400: f"{generate_prose(400, 40)} {QUESTION}",
        500: generate_prose(500, 1500),
    }
    rows = [document(*row) for row in texts.items()]
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS)
    write_parquet(
        tmp_path / "benchmark.parquet", [{"item_id": 1, "text": QUESTION}], BENCHMARK
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [(n, 0) for n in (*range(30), 200, *range(202, 206), 500)] + [(500, 1)]
    assert sorted((row.doc_id, row.piece) for row in pieces) == expected
    assert max(row.offset + row.length for row in pieces) == 2048
