"""Shared training utilities: time-based splits, feature encoding and model persistence."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recohort.functions.labels import first_matching_label, unmask_channel
from recohort.functions.money import null_to_zero
from recohort.settings import DayRange, Settings
from recohort.sources.table import Table

_log = logging.getLogger(__name__)

# Uninformative prior, used when no model has been trained.
PRIOR_PROBABILITY = 0.5


def assign_split(test_range: DayRange, date_col: str = "install_date") -> Column:
    """Label rows ``train`` before the test range, ``test`` within it, and ``score`` after it."""
    conditions = {
        "train": F.col(date_col) < test_range.first,
        "test": F.col(date_col) <= test_range.last,
    }
    return first_matching_label(conditions, otherwise="score")


def in_split(name: str) -> Column:
    return F.col("split") == name


def observed(label_col: str) -> Column:
    """Return the label, or null for ``score`` rows, which are too recent to have one."""
    return F.when(~in_split("score"), F.col(label_col)).alias(label_col)


def one_hot(value: Column, categories: Sequence[str]) -> list[Column]:
    """Return one indicator per category. Other values and nulls map to the baseline."""
    return [value == category for category in categories]


def encode_app_and_channel(settings: Settings) -> list[Column]:
    channel = unmask_channel(F.col("media_source"))
    return [
        *one_hot(F.col("app_short"), settings.apps),
        *one_hot(channel, settings.channels),
    ]


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a feature vector, filling nulls with 0."""
    return array_to_vector(
        F.array(*[null_to_zero(value.cast("double")) for value in features])
    )


class ModelStore:
    """Versioned model storage in a folder. Each new model becomes current; older ones are kept.

    With ``refit=False``, new rows are scored by the current model without retraining.
    """

    def __init__(self, spark: SparkSession, folder: str, refit: bool = True) -> None:
        self._folder = folder
        self._refit = refit
        self._index = Table(spark, folder)

    def model(
        self, estimator: Estimator, model_class: type[Model], train_df: DataFrame
    ) -> Model | None:
        """Fit and save a model if refitting, then return the current one, or None if none exists."""
        if self._refit and not train_df.isEmpty():
            name = f"model-{uuid4().hex}"
            estimator.fit(train_df).save(f"{self._folder}/{name}")
            self._index.annotate({"model": name})
        if not self._index.exists():
            _log.warning(
                "There is no model in %s, so predictions are the prior", self._folder
            )
            return None
        return model_class.load(f"{self._folder}/{self._index.notes['model']}")


def with_probability(
    examples: DataFrame, label_col: str, store: ModelStore
) -> DataFrame:
    """Add the label's ``probability``, using logistic regression fitted on the ``train`` split."""
    train_df = examples.filter(in_split("train")).select(
        "features", F.col(label_col).cast("double")
    )
    estimator = LogisticRegression(
        labelCol=label_col, regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = store.model(estimator, LogisticRegressionModel, train_df)
    if model is None:
        return examples.withColumn("probability", F.lit(PRIOR_PROBABILITY))
    return model.transform(examples).withColumn(
        "probability", vector_to_array("probability")[1]
    )
