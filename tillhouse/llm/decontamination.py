"""Detect benchmark contamination in a training corpus with a positional inverted index.

The index is partitioned by document: each task sorts its own postings by term and writes them as
one segment, so building it needs no shuffle and frequent words cause no skew. A search intersects
the posting lists of each phrase's rarest words, shifted by their offsets in the phrase, then
verifies the remaining words against the text at the candidate positions only.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import broadcast_if_small, get_document_texts
from tillhouse.llm.expressions import let, find_all_matches, map_sliding_windows
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.workspace import Workspace

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = "term long, doc_id long, position int"
# Join posting lists on 64-word position buckets so that a long document is not a hot key.
_POSITION_BUCKET_BITS = 6


@dataclass(frozen=True)
class SearchConfig:
    """Phrase matching parameters.

    A phrase is ``width`` consecutive words of an item, or all words of a shorter item. A proximity
    match has each word within ``slop`` words of its expected position relative to the rarest word.
    ``lists`` is the number of posting lists intersected before the texts are read; it does not
    affect the results.
    """

    width: int = 10
    slop: int = 2
    lists: int = 2


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index with a ``term`` hash, ``doc_id`` and ``position`` per word of a corpus."""

    postings: DataFrame

    @classmethod
    def build(cls, texts: DataFrame, path: str) -> PositionalIndex:
        """Index ``get_document_texts`` output in a new directory, for reuse across benchmarks."""
        words = F.posexplode(find_all_matches("text", _WORD_PATTERN)).alias(
            "position", "word"
        )
        term = F.xxhash64(_ascii_lower(F.col("word"))).alias("term")
        postings = texts.select("doc_id", words).select(term, "doc_id", "position")
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def word_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))

    def search(
        self, texts: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Find all phrases from ``items`` (``item_id``, ``text``) in the indexed ``texts``.

        Each match has ``doc_id``, ``item_id``, ``start`` and ``length`` in words, and ``exact``,
        which is false for proximity-only matches.
        """
        with Workspace(texts.sparkSession) as workspace:
            item_phrases = workspace.store(_extract_phrases(items, config.width))
            phrases = item_phrases.select("phrase", "words").distinct()
            candidates = workspace.store(
                self._intersect(self._plan(phrases, config, workspace), config)
            )
            candidate_ids = broadcast_if_small(
                workspace.store(candidates.select("doc_id").distinct())
            )
            texts = texts.join(candidate_ids, "doc_id", "left_semi")
            matches = _verify_matches(
                texts, candidates.join(phrases, "phrase"), config.slop
            )
            length = F.size("words").alias("length")
            item_matches = matches.join(item_phrases, "words")
            return materialize_with_stats(
                item_matches.select("doc_id", "item_id", "start", length, "exact")
            )

    def _plan(
        self, phrases: DataFrame, config: SearchConfig, workspace: Workspace
    ) -> DataFrame:
        """Return each ``phrase`` with its ``rarest`` terms in the corpus and their offsets."""
        terms = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase", "offset", F.xxhash64("word").alias("term"))
        query_terms = broadcast_if_small(
            workspace.store(terms.select("term").distinct())
        )
        frequencies = (
            self.postings.join(query_terms, "term", "left_semi").groupBy("term").count()
        )
        sort_key = F.struct(
            F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"
        )
        rarest = F.slice(F.sort_array(F.collect_list(sort_key)), 1, config.lists).alias(
            "rarest"
        )
        terms_with_counts = terms.join(workspace.store(frequencies), "term", "left")
        return workspace.store(terms_with_counts.groupBy("phrase").agg(rarest))

    def _intersect(self, plan: DataFrame, config: SearchConfig) -> DataFrame:
        """Intersect posting lists to get candidate ``starts`` per ``doc_id`` and ``phrase``."""
        anchor = F.col("rarest")[0]
        candidates = self.postings.join(
            broadcast_if_small(plan), F.col("term") == anchor["term"]
        ).select(
            "doc_id",
            "phrase",
            "rarest",
            (F.col("position") - anchor["offset"]).alias("start"),
        )
        for rank in range(1, config.lists):
            # Fall back to the anchor term when the phrase has too few words.
            probe = F.coalesce(F.get("rarest", rank), anchor)
            probe_terms = broadcast_if_small(plan.select(probe["term"].alias("term")))
            postings = self.postings.join(probe_terms, "term", "left_semi")
            candidates = _filter_by_probe_term(candidates, probe, postings, config.slop)
        return candidates.groupBy("doc_id", "phrase").agg(
            F.collect_set("start").alias("starts")
        )


def detect_contamination(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document reporting its overlap with the benchmark ``items``.

    Matching is case-insensitive for ASCII letters only. ``n_hit`` is how many of the document's
    ``n_words`` words are covered by exact matches; any hit marks it ``contaminated``. ``item_ids``
    lists the items matched exactly, and ``near_item_ids`` those matched by proximity only.

    Null or empty text has no words, in both documents and items. Duplicate items count once. An
    item with a null id produces hits but is not listed. Null and duplicate document ids are
    handled by ``deduplicate_by_key``, and other columns are ignored.
    """
    texts = get_document_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        index = PositionalIndex.build(texts, workspace.location("postings"))
        matches = index.search(texts, items, config)
        covered_positions = F.explode(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        )
        hits = matches.filter("exact").select(
            "doc_id", covered_positions.alias("position")
        )
        hit_counts = hits.groupBy("doc_id").agg(
            F.count_distinct("position").alias("n_hit")
        )
        matched_items = matches.groupBy("doc_id").agg(
            F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("exactly"),
            F.collect_set("item_id").alias("nearly"),
        )
        report = texts.select("doc_id")
        for doc_stats in (index.word_counts(), hit_counts, matched_items):
            report = report.join(doc_stats, "doc_id", "left")
        proximity_only_ids = F.array_except("nearly", "exactly")
        return materialize_with_stats(
            report.fillna(0, ["n_words", "n_hit"]).select(
                "doc_id",
                "n_words",
                "n_hit",
                (F.col("n_hit") > 0).alias("contaminated"),
                F.sort_array(F.coalesce("exactly", F.array())).alias("item_ids"),
                F.sort_array(F.coalesce(proximity_only_ids, F.array())).alias(
                    "near_item_ids"
                ),
            )
        )


def _ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is faster but also changes non-ASCII letters."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def _tokenize(text_col: str) -> Column:
    return F.transform(find_all_matches(text_col, _WORD_PATTERN), _ascii_lower)


def _extract_phrases(items: DataFrame, width: int) -> DataFrame:
    """Return ``item_id``, ``words`` and their hash ``phrase`` for each phrase of each item.

    Hash collisions only add candidates to verify.
    """

    def build_ngrams(words: Column) -> Column:
        return F.when(F.size(words).between(1, width), F.array(words)).otherwise(
            map_sliding_windows(words, width, F.array)
        )

    phrases = items.select(
        "item_id", F.explode(let(_tokenize("text"), build_ngrams)).alias("words")
    )
    return phrases.distinct().withColumn("phrase", F.xxhash64("words"))


def _filter_by_probe_term(
    candidates: DataFrame, probe: Column, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates with the probe term within ``slop`` of its offset. May return duplicates."""
    expected_position = F.col("start") + probe["offset"]
    bucket_bounds = (
        F.shiftright(expected_position + shift, _POSITION_BUCKET_BITS)
        for shift in (-slop, slop)
    )
    bucketed_candidates = candidates.withColumn(
        "stretch", F.explode(F.sequence(*bucket_bounds))
    )
    return bucketed_candidates.join(
        postings.withColumnRenamed("doc_id", "posted_in"),
        (F.col("doc_id") == F.col("posted_in"))
        & (probe["term"] == F.col("term"))
        & (F.col("stretch") == F.shiftright("position", _POSITION_BUCKET_BITS))
        & (F.abs(F.col("position") - expected_position) <= slop),
        "left_semi",
    ).drop("stretch")


def _verify_matches(texts: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """Return ``doc_id``, ``words``, ``start`` and ``exact`` where the whole phrase matches."""

    def verify_position(tokens: Column, words: Column, start: Column) -> Column:
        def all_words_match(shifts: range) -> Column:
            def word_matches(word: Column, offset: Column) -> Column:
                nearby_tokens = F.array(
                    *(F.get(tokens, start + offset + shift) for shift in shifts)
                )
                return F.array_contains(nearby_tokens, word)

            return F.size(F.filter(words, word_matches)) == F.size(words)

        exact = F.when(all_words_match(range(1)), True).when(
            all_words_match(range(-slop, slop + 1)), False
        )
        return F.struct(start.alias("start"), exact.alias("exact"))

    def verify_document(tokens: Column) -> Column:
        def verify_phrase(candidate: Column) -> Column:
            checks = F.transform(
                candidate["starts"],
                lambda start: verify_position(tokens, candidate["words"], start),
            )
            return F.struct(candidate["words"].alias("words"), checks.alias("checks"))

        return F.transform("places", verify_phrase)

    # Collect each document's candidates into one row so that its text is tokenized only once.
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("words", "starts")).alias("places")
    )
    return (
        texts.join(candidates_by_doc, "doc_id")
        .select("doc_id", F.inline(let(_tokenize("text"), verify_document)))
        .select("doc_id", "words", F.inline("checks"))
        .filter(F.col("exact").isNotNull())
    )
