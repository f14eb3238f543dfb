"""Quality filtering by the likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. The trusted texts and the raw
corpus each define a multinomial over the buckets, and a text's score is the mean log-likelihood
ratio of its n-grams (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). Only bucket counts are shuffled, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.llm.corpus import sample_documents
from tillhouse.llm.expressions import (
    WORD_PATTERN,
    let,
    find_all_matches,
    map_adjacent_pairs,
    map_sliding_windows,
    with_columns_evaluated_once,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WIDTH = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Tokenize punctuation runs separately so noise is detected regardless of the adjacent word.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log-likelihood ratio of trusted text to raw text for each hash bucket."""

    log_ratios: list[float]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = 16_384,
        prior: float = 20.0,
    ) -> LikelihoodRatio:
        """Fit the model from n-gram counts over the ``text`` of all rows in both DataFrames.

        Raw counts are scaled to the trusted total, and both are smoothed by adding ``prior`` per
        bucket. This shrinks the log ratios of low-count buckets towards zero. All log ratios are
        zero if there is no trusted text.
        """
        trusted_counts = _count_buckets(trusted, buckets)
        raw_counts = _count_buckets(raw, buckets)
        scale = sum(trusted_counts) / max(sum(raw_counts), 1)
        ratios = (
            (t + prior) / (r * scale + prior)
            for t, r in zip(trusted_counts, raw_counts)
        )
        return cls([round(math.log(ratio), 6) for ratio in ratios])

    def score(self, text: Column | str) -> Column:
        """Return the mean log ratio of the text's n-grams, or null if it has none."""
        ratios = typed_literal(self.log_ratios, "array<double>")

        def mean_log_ratio(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + ratios[bucket]
            )
            return F.try_divide(total, F.size(buckets))

        return let(_ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, limit: int = 100_000
) -> DataFrame:
    """Uniformly sample at most ``limit`` documents labelled high quality and not flagged toxic."""
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return sample_documents(docs, trusted, limit)


def score_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = -0.2
) -> DataFrame:
    """Add quality metrics, a score and filter flags to every row, based on its full ``text``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words inside a repeated five-word window.
    ``base_failed`` flags rows with fewer than 10 words or over 20% repeated words. Any other row is
    ``kept`` if its ``score`` is at least ``threshold``, in nats per n-gram.

    Rows are scored independently, so duplicates get the same result and IDs may be null. Null or
    empty text has zero words and a null score, and is not kept. Existing columns with the output
    names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    count_cols = ["n_words", "word_chars", "n_repeat_words"]
    scored = with_columns_evaluated_once(
        docs,
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text),
        score=model.score(text),
    )
    docs_with_counts = scored.drop(*count_cols).select(
        "*", F.inline(F.array(_word_counts(text)))
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    meets_threshold = F.coalesce(F.col("score") >= threshold, F.lit(False))
    return docs_with_counts.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_threshold}
    )


def _token_bucket(token: Column, buckets: int) -> Column:
    return F.pmod(F.hash(token), F.lit(buckets))


def _pair_bucket(first: Column, second: Column, buckets: int) -> Column:
    """Hash a bigram. Pairs of equal tokens share bucket 0 to capture repetition of any word."""
    return F.when(first == second, 0).otherwise((first * 31 + second) % buckets)


def _ngram_buckets(text: Column | str, buckets: int) -> Column:
    def append_bigrams(unigrams: Column) -> Column:
        return F.concat(
            unigrams,
            map_adjacent_pairs(unigrams, lambda a, b: _pair_bucket(a, b, buckets)),
        )

    tokens = find_all_matches(text, _TOKEN_PATTERN)
    return let(
        F.transform(tokens, lambda token: _token_bucket(token, buckets)), append_bigrams
    )


def _count_buckets(docs: DataFrame, buckets: int) -> list[int]:
    """Count n-grams per bucket, using the same hashing as ``_ngram_buckets``.

    Exploding to one row per token allows Spark codegen, which higher-order functions do not.
    """
    tokens = (
        docs.select(find_all_matches("text", _TOKEN_PATTERN).alias("tokens"))
        # An inner explode would make Spark tokenize again, to filter out the empty arrays first.
        .select("tokens", F.posexplode_outer("tokens").alias("at", "token"))
        .filter(F.col("at").isNotNull())
        .select(
            "at",
            _token_bucket(F.get("tokens", F.col("at") - 1), buckets).alias("before"),
            _token_bucket(F.col("token"), buckets).alias("single"),
        )
    )
    bigram_bucket = F.when(
        F.col("at") > 0, _pair_bucket(F.col("before"), F.col("single"), buckets)
    )
    ngrams = tokens.select(
        F.stack(F.lit(2), F.col("single"), bigram_bucket).alias("bucket")
    )
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_duplicates = let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return n_duplicates.cast("long")


def _word_counts(text: Column) -> Column:
    def compute_counts(words: Column) -> Column:
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        windows = let(
            word_hashes,
            lambda hashes: map_sliding_windows(hashes, REPEAT_WIDTH, F.xxhash64),
        )
        n_repeat_words = let(windows, _count_words_in_repeated_windows)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            n_repeat_words.cast("long").alias("n_repeat_words"),
        )

    # Splitting on a single character is much faster than matching each word.
    return let(
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        compute_counts,
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting the 64-bit window hashes makes duplicates adjacent. Most texts have no duplicates and
    skip the sort.
    """

    def find_duplicates(sorted_hashes: Column) -> Column:
        return map_adjacent_pairs(
            sorted_hashes, lambda first, second: F.when(first == second, first)
        )

    def count_covered_words(unique_windows: Column) -> Column:
        """Count covered words in one pass over the windows.

        ``unique_windows`` is in text order, so a window that differs from its next entry is a
        duplicate.
        """

        def make_state(
            n_unique: Column, n_unique_at_last_repeat: Column, n_covered: Column
        ) -> Column:
            return F.struct(
                n_unique.alias("passed"),
                n_unique_at_last_repeat.alias("last"),
                n_covered.alias("n"),
            )

        def update_state(acc: Column, window: Column) -> Column:
            n_unique = acc["passed"]
            n_unique_at_last_repeat = acc["last"]
            n_covered = acc["n"]
            newly_covered = F.least(
                n_unique - n_unique_at_last_repeat + 1, F.lit(REPEAT_WIDTH)
            )
            return F.when(
                window == F.get(unique_windows, n_unique),
                make_state(n_unique + 1, n_unique_at_last_repeat, n_covered),
            ).otherwise(make_state(n_unique, n_unique, n_covered + newly_covered))

        return F.aggregate(
            windows, make_state(F.lit(0), F.lit(-REPEAT_WIDTH), F.lit(0)), update_state
        )["n"]

    unique_windows = F.array_except(
        windows, let(F.sort_array(windows), find_duplicates)
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(has_duplicates, let(unique_windows, count_covered_words)).otherwise(0)
