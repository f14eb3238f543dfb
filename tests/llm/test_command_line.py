from __future__ import annotations

from tests.llm.support import collect_by_id, make_corpus
from tillhouse.llm.__main__ import main


def test_writes_query_result_to_output_directory(spark, tmp_path):
    make_corpus(spark, {1: "one", 2: "two"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "balanced_shards",
            "--source",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert collect_by_id(spark.read.parquet(str(tmp_path / "out")), "shard") == {
        1: (0,),
        2: (1,),
    }
