from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df
from tillhouse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS

CLEAN_TEXTS = {n: random_text(n, 120) for n in range(200)}
BENCHMARK_QUESTION = random_text(1000, 25)
# Synthetic documents, keyed by the stage expected to remove them.
BAD_TEXTS_BY_STAGE = {
    "quality": {300: "too short", 301: "again and " * 50}
    | {n: random_text(n, 200).replace(" ", "$$$ ") for n in range(302, 320)},
    "near_duplicates": {
        400: CLEAN_TEXTS[1],
        401: CLEAN_TEXTS[2] + " and a little more",
    },
    "decontamination": {500: f"{random_text(500, 100)} {BENCHMARK_QUESTION}"},
}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("export")
    texts = CLEAN_TEXTS | {
        n: text
        for bad_texts in BAD_TEXTS_BY_STAGE.values()
        for n, text in bad_texts.items()
    }
    rows = [
        (n, texts[n], "en" if n % 3 else "de", "hot" if n % 5 else "cold")
        for n in texts
    ]
    tables = {
        DOCUMENTS: make_corpus(spark, rows),
        LABELS: make_df(spark, LABELS, [(n, 1, 0) for n in range(150)]),
        BENCHMARK: make_df(spark, BENCHMARK, [(1, BENCHMARK_QUESTION)]),
    }
    for table, df in tables.items():
        df.write.parquet(f"{export_dir}/{table.name}.parquet")
    return str(export_dir)


def test_stages_remove_expected_documents_and_match_full_run(spark, export, tmp_path):
    docs = spark.read.parquet(f"{export}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = collect_by_id(docs)
        stage(spark, docs, export).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after = collect_by_id(docs.select(*DOCUMENTS.columns))
        assert after.items() <= before.items()
        if name == "mixing":
            minority_count = sum(source == "cold" for _, _, source, _ in after.values())
            assert 80 < len(after) < 120 and minority_count > 0.26 * len(after)
        else:
            assert (
                before.keys() - after.keys() == BAD_TEXTS_BY_STAGE.get(name, {}).keys()
            )
    assert docs.select("shard").distinct().count() == 16
    assert collect_by_id(corpus_pipeline.run(spark, export)) == collect_by_id(docs)


@pytest.mark.parametrize(
    ("name", "always", "never"),
    [
        ("quality", {3, 4}, {1, 2}),
        ("near_duplicates", {1, 3, 4}, {2}),
        ("decontamination", {1, 2, 3, 4}, set()),
        ("mixing", set(), {1, 2}),
        ("sharding", {1, 2, 3, 4}, set()),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, export, name, always, never
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (1, None),
        (2, ""),
        *[(3, CLEAN_TEXTS[3], None, None)] * 2,
        (4, random_text(4, 50_000)),
    ]
    result = stage(
        spark,
        with_clashing_columns(make_corpus(spark, [*rows, (None, CLEAN_TEXTS[5])])),
        export,
    )
    assert result.drop("size", "shard", "slot").dtypes == make_corpus(spark, []).dtypes
    assert always <= collect_by_id(result).keys() <= {1, 2, 3, 4} - never
    assert stage(spark, make_corpus(spark, []), export).isEmpty()
