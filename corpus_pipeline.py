"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory of the Parquet
export containing ``labels`` and ``benchmark``. Stages read only the ``DOCUMENTS`` columns, drop
rows with a null ID and deduplicate by ID. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    broadcast_if_small,
    deduplicate_by_key,
)
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.jaccard_join import cluster_near_duplicates
from tillhouse.llm.mixing import mix, vocabulary_topic
from tillhouse.llm.quality import (
    LikelihoodRatio,
    score_quality,
    sample_trusted_documents,
)
from tillhouse.llm.sharding import shard_documents
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.sources.snapshots import read_snapshot
from tillhouse.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or score poorly against the trusted sample."""
    docs = _prepare_documents(docs)
    model = LikelihoodRatio.fit(
        sample_trusted_documents(docs, read_snapshot(spark, sf_dir, LABELS)), docs
    )
    return score_quality(docs, model).filter("kept").select(*DOCUMENTS.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Blank texts form one cluster."""
    docs = _prepare_documents(docs)
    return _exclude_documents(
        docs, cluster_near_duplicates(docs).filter(F.col("doc_id") != F.col("class_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an exact match of a benchmark phrase. Blank texts are kept."""
    docs = _prepare_documents(docs)
    contamination_df = detect_contamination(
        docs, read_snapshot(spark, sf_dir, BENCHMARK)
    )
    return _exclude_documents(docs, contamination_df.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic mix. Drop blank texts."""
    with_topics = _prepare_documents(docs).withColumn("topic", vocabulary_topic("text"))
    return mix(with_topics).filter("sampled").select(*DOCUMENTS.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, adding its ``size`` and ``slot`` in the shard."""
    return shard_documents(docs, 16)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the exported documents, materializing intermediate results as Parquet."""
    docs = read_snapshot(spark, sf_dir, DOCUMENTS)
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_with_stats(final_stage(spark, docs, sf_dir))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(DOCUMENTS.conform(docs))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(excluded_docs.select("doc_id")), "doc_id", "left_anti"
    )
