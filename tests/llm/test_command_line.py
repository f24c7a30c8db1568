from indexledger.llm.__main__ import main
from tests.support import read_parquet


def test_save_option_writes_report(spark, odd_corpus, tmp_path):
    main(
        ["mixed_shards", odd_corpus, "--save", str(tmp_path / "report.parquet")], spark
    )
    assert len(read_parquet(tmp_path, "report")) == len(
        read_parquet(odd_corpus, "documents")
    )
