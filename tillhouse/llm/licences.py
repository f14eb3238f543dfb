"""Licence notice detection with a paragraph classifier.

A multinomial logistic regression over unigrams and bigrams from licence text distinguishes notices
from ordinary text and predicts the licence family. Probabilities are calibrated on held-out
paragraphs. A notice is labelled unknown unless the prediction is confident enough and matches one
of that family's templates. The fitted model is a few small arrays, so inference runs in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal, text_array
from tillhouse.llm.corpus import sample_documents, get_document_texts
from tillhouse.llm.expressions import (
    let,
    find_all_matches,
    phrase,
    map_sliding_windows,
    with_columns_evaluated_once,
)
from tillhouse.llm.licence_notices import (
    CLASSES,
    NO_NOTICE,
    TEMPLATES,
    UNKNOWN,
    Example,
    generate_examples,
)
from tillhouse.workspace import Workspace

# A line break ends a paragraph after a full sentence or before a blank line.
_PARAGRAPH_END_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# N-grams made up only of these words are too common to be useful features.
_STOP_WORDS = frozenset(
    "a an and are as be by can for from has in is it may no not of on or that the this to which"
    " with you".split()
)
# Sampled paragraphs that could be notices are excluded from the negative examples.
_NOTICE_PREFILTER_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|permi|redistrib|public domain|proprietary|\bcc|gpl"
)
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 9)]


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier with weights indexed by n-gram and class, in ``CLASSES`` order."""

    ngrams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    """The templates of each class, encoded as n-gram indices."""
    temperature: float = 1.0
    min_confidence: float = 0.5

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_paragraphs: int = 2000, unknown_error: float = 0.05
    ) -> LicenceModel:
        """Train on synthetic notices and at most ``sample_paragraphs`` paragraphs of ``docs``.

        The temperature minimises the log loss on held-out paragraphs. ``min_confidence`` is then
        raised until the fraction of held-out unknown licences that would be assigned a family is
        at most ``unknown_error``.
        """
        spark = docs.sparkSession
        with Workspace(spark) as workspace:
            synthetic = workspace.store(
                _with_ngrams(_create_literal_df(spark, list(generate_examples())))
            )
            ngrams = _build_vocabulary(synthetic)
            # A single word is not a notice, even if it is a licence name.
            unigram_examples = [
                Example(NO_NOTICE, ngram, False) for ngram in ngrams if " " not in ngram
            ]
            negatives = _create_literal_df(spark, unigram_examples).union(
                _sample_negative_examples(docs, sample_paragraphs)
            )
            labelled = synthetic.union(
                workspace.store(_with_ngrams(negatives))
            ).coalesce(1)
            weights, intercepts = _fit_logistic_regression(
                labelled.filter(~F.col("held_out")), ngrams
            )
            model = cls(ngrams, weights, intercepts, _encode_templates(spark, ngrams))
            return model._calibrated(labelled.filter("held_out"), unknown_error)

    def features(self, paragraphs: DataFrame, *keys: str) -> DataFrame:
        """Return ``keys`` and feature indices for paragraphs with in-vocabulary ``ngrams``."""
        indexed_ngrams = F.posexplode(text_array(self.ngrams)).alias("feature", "ngram")
        vocabulary = paragraphs.sparkSession.range(1, numPartitions=1).select(
            indexed_ngrams
        )
        exploded = paragraphs.select(*keys, F.explode_outer("ngrams").alias("ngram"))
        matched = exploded.join(F.broadcast(vocabulary), "ngram")
        return matched.groupBy(*keys).agg(
            F.sort_array(F.collect_set("feature")).alias("features")
        )

    def probabilities(self, features: Column, temperature: Column) -> Column:
        """Compute class probabilities with a temperature-scaled softmax."""
        weights = typed_literal(self.weights, "array<array<double>>")
        logits = F.aggregate(
            features,
            typed_literal(self.intercepts, "array<double>"),
            lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
        )

        def exponentiate(values: Column) -> Column:
            return F.transform(
                values, lambda x: F.exp((x - F.array_max(values)) / temperature)
            )

        def normalize(values: Column) -> Column:
            total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
            return let(
                total,
                lambda denominator: F.transform(values, lambda x: x / denominator),
            )

        return let(let(logits, exponentiate), normalize)

    def template_match(self, features: Column, class_index: Column) -> Column:
        """Return the highest n-gram coverage among the class's templates, or 0 if it has none."""
        templates = typed_literal(self.templates, "array<array<array<int>>>")[
            class_index
        ]
        coverages = F.transform(
            templates,
            lambda template: F.size(F.array_intersect(template, features))
            / F.size(template),
        )
        return F.coalesce(F.array_max(coverages), F.lit(0.0))

    def _calibrated(self, held_out: DataFrame, unknown_error: float) -> LicenceModel:
        trials = self.features(held_out, "label", "text").withColumn(
            "temperature", F.explode(typed_literal(_TEMPERATURES, "array<double>"))
        )
        trials = with_columns_evaluated_once(
            trials, p=self.probabilities(F.col("features"), F.col("temperature"))
        )
        loss = -F.log(F.greatest(F.col("p")[_class_index("label")], F.lit(1e-12)))
        max_family_prob = F.array_max(F.slice("p", 3, len(CLASSES)))
        false_positive_prob = F.when(F.col("label") == UNKNOWN, max_family_prob)
        best = (
            trials.groupBy("temperature")
            .agg(
                F.avg(loss).alias("loss"),
                F.percentile(false_positive_prob, 1 - unknown_error).alias("bar"),
            )
            .orderBy("loss", "temperature")
            .first()
        )
        threshold = max(best.bar, self.min_confidence)
        return replace(self, temperature=best.temperature, min_confidence=threshold)


def find_notices(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.8
) -> DataFrame:
    """Return one row for each paragraph classified as a licence notice.

    ``paragraph`` is a zero-based index within ``doc_id``. ``predicted`` is the most probable class
    and ``confidence`` is its probability. ``licence`` equals ``predicted`` if the confidence
    exceeds the model's threshold and ``template_match`` is at least ``min_match``, and is
    ``unknown`` otherwise. Paragraphs with no in-vocabulary n-grams are never notices.
    """
    paragraphs = _with_ngrams(_split_paragraphs(get_document_texts(docs)))
    scored = with_columns_evaluated_once(
        model.features(paragraphs, "doc_id", "paragraph"),
        p=model.probabilities(F.col("features"), F.lit(model.temperature)),
    )
    predicted_index = (F.array_position("p", F.array_max("p")) - 1).cast("int")
    notices = scored.filter(predicted_index != CLASSES.index(NO_NOTICE)).select(
        "doc_id",
        "paragraph",
        text_array(CLASSES)[predicted_index].alias("predicted"),
        F.array_max("p").alias("confidence"),
        model.template_match(F.col("features"), predicted_index).alias(
            "template_match"
        ),
    )
    is_confirmed = (F.col("confidence") > model.min_confidence) & (
        F.col("template_match") >= min_match
    )
    return notices.withColumn(
        "licence", F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN)
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.8
) -> DataFrame:
    """Return one row per document with ``n_notices`` and the sorted, distinct ``licences``.

    ``licence`` is the confirmed family with the highest ``confidence``; ties go to the name that
    sorts last. It is ``unknown`` if no family is confirmed, or ``none`` if there are no notices,
    including for null or empty text. IDs are handled as in ``deduplicate_by_key``, and other
    columns are ignored.
    """
    ranking_key = F.struct(F.col("licence") != UNKNOWN, "confidence", "licence")
    notices_by_doc = (
        find_notices(docs, model, min_match)
        .groupBy("doc_id")
        .agg(
            F.max(ranking_key).alias("best"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.count("*").alias("n_notices"),
        )
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(notices_by_doc, "doc_id", "left").select(
        "doc_id",
        F.coalesce("best.licence", F.lit(NO_NOTICE)).alias("licence"),
        "best.confidence",
        F.coalesce("licences", F.array()).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "text"
    )
    return docs.select("doc_id", paragraphs)


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    words = find_all_matches(F.lower("text"), _WORD_PATTERN)
    ngrams = let(
        words,
        lambda unigrams: F.concat(unigrams, map_sliding_windows(unigrams, 2, phrase)),
    )
    return paragraphs.withColumn("ngrams", ngrams)


def _class_index(label_col: str) -> Column:
    return (F.array_position(text_array(CLASSES), F.col(label_col)) - 1).cast("int")


def _create_literal_df(spark: SparkSession, rows: list[Example]) -> DataFrame:
    schema = "array<struct<label:string,text:string,held_out:boolean>>"
    rows_literal = typed_literal([row._asdict() for row in rows], schema)
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))


def _sample_negative_examples(docs: DataFrame, limit: int) -> DataFrame:
    paragraphs = _split_paragraphs(
        sample_documents(docs.select("doc_id", "text"), docs, limit)
    )
    text_hash = F.xxhash64("text")
    non_notices = paragraphs.filter(~F.col("text").rlike(_NOTICE_PREFILTER_PATTERN))
    sampled = non_notices.groupBy("doc_id").agg(
        F.min_by("text", text_hash).alias("text")
    )
    return sampled.select(F.lit(NO_NOTICE), "text", text_hash % 4 == 0)


def _build_vocabulary(examples: DataFrame) -> list[str]:
    """Collect n-grams from known families only.

    This keeps unknown licence names out of the vocabulary, as they will be at inference time.
    """
    family_examples = examples.filter(
        ~F.col("label").isin(NO_NOTICE, UNKNOWN)
    ).coalesce(1)
    ngrams = {
        ngram
        for (ngram,) in family_examples.select(F.explode("ngrams")).distinct().collect()
    }
    return sorted(
        ngram for ngram in ngrams if not _STOP_WORDS.issuperset(ngram.split())
    )


def _encode_templates(spark: SparkSession, ngrams: list[str]) -> list[list[list[int]]]:
    ngram_to_index = {ngram: index for index, ngram in enumerate(ngrams)}
    rows = _with_ngrams(
        _create_literal_df(spark, [Example(*template, False) for template in TEMPLATES])
    ).collect()
    encoded = [
        (
            row.label,
            sorted(
                ngram_to_index[ngram] for ngram in ngram_to_index.keys() & row.ngrams
            ),
        )
        for row in rows
    ]
    return [
        [features for label, features in encoded if label == name] for name in CLASSES
    ]


def _fit_logistic_regression(
    training: DataFrame, ngrams: list[str]
) -> tuple[list[list[float]], list[float]]:
    vectorizer = CountVectorizerModel.from_vocabulary(
        ngrams, "ngrams", "features", binary=True
    )
    # Sort the rows so the weights are reproducible on any cluster.
    ordered = training.sortWithinPartitions("text", "label")
    vectorized = vectorizer.transform(ordered).select(
        "features", _class_index("label").alias("label")
    )
    model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    ).fit(vectorized)
    weights = model.coefficientMatrix.toArray().T.round(4)
    return weights.tolist(), model.interceptVector.toArray().round(4).tolist()
