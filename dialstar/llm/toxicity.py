"""Toxicity scoring with gradient-boosted trees over dense text features and isotonic calibration.

The labelled texts are split into folds. Each fold's features use lexicons learned on the other
folds, and its raw scores come from trees fitted on those folds. Calibration therefore uses only
out-of-fold scores, which resemble those of unseen texts. Inference averages all the fold models.

Lexicons, features and scores are computed in Spark. Only the features of the bounded training
sample, twenty values per row, are collected to the driver to fit the trees.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from dialstar.functions.draws import DEFAULT_SEED
from dialstar.llm.boosting import BoostedTrees, fit_isotonic, fit_trees
from dialstar.llm.corpus import read_table
from dialstar.llm.toxicity_features import ABUSIVE_WORDS, Lexicons, text_features
from dialstar.llm.toxicity_lexicons import learn_lexicons
from dialstar.llm.workers import apply_text_udf, sanitize_utf8
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.stacking import union_by_name
from dialstar.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 50_000

NUM_FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons, boosted trees and their calibration. Without trees, every score is 0."""

    lexicons: Lexicons | None = None
    boosters: Sequence[BoostedTrees] = ()
    calibration: tuple[np.ndarray, np.ndarray] | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that ``text`` is toxic.

        The full text is the only input. Rows are scored independently, so identical texts get the
        same score. Null text is treated as empty. Any existing ``score`` column is replaced, and
        other columns are preserved.
        """
        return docs.withColumn("score", self._score_column(docs.sparkSession))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return docs.filter(self._score_column(docs.sparkSession) < threshold)

    def _score_column(self, spark: SparkSession) -> Column:
        return (
            apply_text_udf(spark, "text", self._scores, "double")
            if self.boosters
            else lit(0.0)
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _feature_matrix(texts, self.lexicons)
        raw_scores = np.mean(
            [booster.chances(features) for booster in self.boosters], axis=0
        )
        return pa.array(np.interp(raw_scores, *self.calibration))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    listed_words: Collection[str] = ABUSIVE_WORDS,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_training_rows`` labels are sampled using ``seed``. Labels with a null id or value
    are ignored. Identical texts are deduplicated and labelled toxic if any copy is. If any fold's
    training set lacks either class, as with empty tables, a warning is logged and the returned
    model scores every text 0.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        examples = materialize(
            _sample_training_examples(docs, labels, max_training_rows, seed)
        )
        label_counts = np.zeros((NUM_FOLDS, 2), np.int64)
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            label_counts[fold, label] = count
        if not (label_counts.sum(axis=0) - label_counts).all():
            log.warning(
                "Too few clean or toxic examples to learn from; all scores will be 0."
            )
            return ToxicityModel()

        *fold_lexicons, lexicons = learn_lexicons(examples, label_counts, listed_words)
        featurized = union_by_name(
            examples.filter(col("fold") == fold).withColumn(
                "features", _features(spark, lex)
            )
            for fold, lex in enumerate(fold_lexicons)
        )
        # Sort the sample so that the fitted trees do not depend on partitioning.
        sample = featurized.drop("text").toArrow().sort_by("key")

    features = np.stack(sample["features"].to_numpy())
    label, fold = sample["label"].to_numpy(), sample["fold"].to_numpy()
    boosters = [
        fit_trees(features[fold != n], label[fold != n]) for n in range(NUM_FOLDS)
    ]
    out_of_fold_scores = np.choose(
        fold, [booster.chances(features) for booster in boosters]
    )
    return ToxicityModel(lexicons, boosters, fit_isotonic(out_of_fold_scores, label))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(valid_labels.count() or 1))
    # Pre-filter so the single task that applies the limit gets few rows, whatever the input size.
    sampled_labels = (
        valid_labels.filter(sample_key < 2 * limit)
        .select("doc_id", col("toxic").cast("int").alias("label"))
        .orderBy(sample_key, "doc_id", "label")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(materialize(sampled_labels)), "doc_id")
        .groupBy(sanitize_utf8("text").alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("key", xxhash64(lit(seed), "text"))
        .withColumn("fold", pmod("key", lit(NUM_FOLDS)))
    )


def _features(spark: SparkSession, lexicons: Lexicons) -> Column:
    def compute_features(texts: pa.Array) -> pa.ListArray:
        matrix = _feature_matrix(texts, lexicons)
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return apply_text_udf(spark, "text", compute_features, "array<double>")


def _feature_matrix(texts: pa.Array, lexicons: Lexicons) -> np.ndarray:
    return np.column_stack(list(text_features(texts, lexicons).values()))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_on_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the ``documents`` and ``labels`` tables, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def score_documents(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_on_tables(spark, data_dir).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
