"""Train, persist, apply and evaluate a binary classification model."""

import logging
from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, zeroifnull

from dialstar.functions.amounts import safe_divide
from dialstar.functions.dates import start_of_day
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import Table
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

log = logging.getLogger(__name__)

# L2 penalty, divided by the example count: it stabilizes small datasets and fades on large ones.
_PENALTY_EXAMPLES = 5.0
# Round scores to this many decimals to mask differences in floating-point summation order.
_DECIMALS = 6


class PointInTimeStaging(Staging):
    """Staging as of the start of a day, to prevent data leakage from rows loaded later."""

    def __init__(self, staging: Staging, day: date):
        super().__init__(staging.spark, staging.folder)
        self._staging = staging
        self.day = day

    def read(self, table: Table) -> DataFrame:
        df = self._staging.read(table)
        if not table.is_append_only:
            return df
        return df.filter(col("load_date") < start_of_day(self.day))


class RiskModel:
    """A logistic regression over named feature expressions, saved in a store under ``name``."""

    def __init__(self, store: Store, name: str, features: Mapping[str, Column]):
        self._store = store
        self._name = name
        self._features = features

    def train(self, examples: DataFrame, outcome: Column) -> None:
        """Fit and save the model. It becomes the store's active model on the next commit."""
        training_df = materialize(
            examples.select(
                self._values().alias("values"), outcome.cast("double").alias("label")
            )
        )
        # Add-one smoothing keeps the fit defined when a class is absent from the training data.
        smoothing_rows = [([0.0] * len(self._features), label) for label in (0.0, 1.0)]
        smoothed_df = training_df.unionByName(
            literal_table(training_df.sparkSession, smoothing_rows, training_df.schema)
        )
        regression = LogisticRegression(
            regParam=_PENALTY_EXAMPLES / smoothed_df.count()
        )
        model = regression.fit(
            smoothed_df.withColumn("features", array_to_vector("values"))
        )
        model_dir = f"_models/{self._name}-{uuid4().hex}"
        model.save(f"{self._store.root}/{model_dir}")
        weights = dict(zip(self._features, model.coefficients.toArray().tolist()))
        self._store.properties[self._name] = {"folder": model_dir, "weights": weights}
        log.info("Trained %s: %s", self._name, weights)

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the saved model's positive-class probability as ``output_column``."""
        model_dir = self._store.properties[self._name]["folder"]
        model = LogisticRegressionModel.load(f"{self._store.root}/{model_dir}")
        scored_df = model.transform(
            df.withColumn("features", array_to_vector(self._values()))
        )
        probability = F.round(vector_to_array("probability")[1], _DECIMALS)
        return scored_df.select(*df.columns, probability.alias(output_column))

    def _values(self) -> Column:
        return array(
            *(zeroifnull(value.cast("double")) for value in self._features.values())
        )


def evaluate_predictions(
    predictions: DataFrame, probability_column: str, label_column: str
) -> DataFrame:
    """Return one row with case and positive counts, mean probability, Brier score and ROC AUC.

    AUC is computed from a histogram of at most 10,001 score bins, regardless of input size.
    """
    is_positive = col(label_column)
    score = col(probability_column)
    bins = predictions.groupBy(F.round(score, 4).alias("band")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        F.sum(score).alias("expected"),
        F.sum((score - is_positive.cast("int")) ** 2).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("band")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(col("positives") * col("outranked"))
    return bins.withColumn("outranked", negatives_below).agg(
        (positives + negatives).alias("cases"),
        positives.alias("positives"),
        safe_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        safe_divide(F.sum("squared_error"), positives + negatives).alias("brier_score"),
        safe_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )
