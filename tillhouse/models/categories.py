"""Naive Bayes classifier that predicts a product's category from its name and description.

The model consists only of word counts, so a product's own counts can be subtracted at scoring time.
This gives leave-one-out predictions from a single training pass, making each one an independent
check on the recorded category. The counts stay in DataFrames, so model size is not limited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.missing import markers_to_null
from tillhouse.functions.text import distinct_words
from tillhouse.operators.joins import (
    materialize_with_stats,
    prepare_skew_join,
    repartition_for_fanout,
)
from tillhouse.operators.repeats import count_repeats
from tillhouse.session import materialize

# Appended to every text, so its count in a category equals the category's product count.
_BIAS_TOKEN = ""
# Smoothing: pseudo-count of products per category, with the catalogue-wide word distribution.
_PRIOR_PRODUCTS = 20.0
# Log-probabilities are summed in fixed point at this resolution, so that subtraction is exact.
_SCORE_RESOLUTION = 1e-9

_TEXT_KEY = ["product_id", "text_id"]


def predict_categories(products: DataFrame) -> DataFrame:
    """Return ``known_category`` and ``predicted_category`` for each row with a ``product_id``."""
    text = F.concat_ws(" ", "product_name", "product_description")
    documents = markers_to_null(products).select(
        "product_id",
        F.xxhash64(text).alias("text_id"),
        F.col("product_category").alias("category"),
        text.alias("text"),
    )
    tokenized = repartition_for_fanout(documents.distinct(), *_TEXT_KEY).withColumn(
        "words", distinct_words(F.col("text"))
    )
    token_columns = {
        "length": F.size("words"),
        "word": F.explode(F.array_append("words", _BIAS_TOKEN)),
    }
    scores = _category_scores(
        materialize(tokenized.withColumns(token_columns).drop("text", "words"))
    )
    predictions = scores.groupBy(*_TEXT_KEY).agg(
        F.max_by("category", F.struct("score", "category")).alias("predicted_category")
    )
    return (
        documents.dropna(subset=["product_id"])
        .join(prepare_skew_join(predictions, *_TEXT_KEY), _TEXT_KEY, "left")
        .select(
            "product_id",
            F.col("category").alias("known_category"),
            "predicted_category",
        )
    )


def _category_scores(tokens: DataFrame) -> DataFrame:
    """Compute each text's unnormalized log-probability for every category with other products.

    In this formulation a word absent from a category contributes zero, so only non-zero counts
    are joined.
    """
    text_tokens = tokens.drop("category").distinct()
    labelled_tokens = (
        tokens.select("product_id", "word", "category")
        .dropna(subset="category")
        .distinct()
    )
    model = materialize_with_stats(_word_weights(text_tokens, labelled_tokens))
    contributions = (
        repartition_for_fanout(text_tokens, *_TEXT_KEY)
        .join(model, "word")
        .select(*_TEXT_KEY, "length", "category", "all_products.*")
    )
    leave_one_out_deltas = (
        text_tokens.join(labelled_tokens, ["product_id", "word"])
        .join(model, ["word", "category"])
        .select(*_TEXT_KEY, "length", "category", "one_fewer.*")
    )
    category_size = F.col("size")
    log_likelihood = F.col("evidence") * _SCORE_RESOLUTION - F.col("length") * F.log(
        category_size + _PRIOR_PRODUCTS
    )
    return (
        contributions.unionByName(leave_one_out_deltas)
        .groupBy(*_TEXT_KEY, "length", "category")
        .agg(F.sum("size").alias("size"), F.sum("evidence").alias("evidence"))
        .filter(category_size > 0)
        .withColumn("score", F.log(category_size) + log_likelihood)
    )


def _word_weights(text_tokens: DataFrame, labelled_tokens: DataFrame) -> DataFrame:
    """Compute word weights per category (``all_products``) and leave-one-out deltas (``one_fewer``).

    Each product is counted once per word and category, even if it has multiple rows.
    """
    is_word = F.col("word") != _BIAS_TOKEN
    pseudo_count = F.col("texts") * (
        _PRIOR_PRODUCTS / max(text_tokens.filter(~is_word).count(), 1)
    )

    def log_weight(product_count: Column) -> Column:
        return (F.log1p(product_count / pseudo_count) / _SCORE_RESOLUTION).cast("long")

    def weight_delta(old_count: Column, new_count: Column) -> Column:
        return F.struct(
            F.when(is_word, 0).otherwise(new_count - old_count).alias("size"),
            F.when(is_word, log_weight(new_count) - log_weight(old_count))
            .otherwise(0)
            .alias("evidence"),
        )

    document_frequencies = count_repeats(text_tokens.select("word"), "texts")
    word_counts = count_repeats(labelled_tokens.drop("product_id"), "products")
    product_count = F.col("products")
    return word_counts.join(
        prepare_skew_join(document_frequencies, "word"), "word"
    ).select(
        "word",
        "category",
        weight_delta(F.lit(0), product_count).alias("all_products"),
        weight_delta(product_count, product_count - 1).alias("one_fewer"),
    )
