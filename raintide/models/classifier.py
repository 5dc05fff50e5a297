"""Training, persistence and inference for the logistic regression models.

*Examples* have a ``features`` array, a boolean ``label`` that is null while the outcome is
unknown, and ``known_at``, the timestamp of the latest data that the label depends on.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.functions import clock
from raintide.functions.nulls import all_not_null
from raintide.storage import materialize

logger = logging.getLogger(__name__)

_L2_PENALTY = 1e-5
_TOLERANCE = 1e-4


def assemble_features(*cols: Column) -> Column:
    """Combine numeric and boolean columns into a feature array, filling nulls with 0."""
    return F.array(*(F.coalesce(col.cast("double"), F.lit(0.0)) for col in cols))


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform, so that one outlier hour cannot dominate a fit."""
    return F.signum(value) * F.log1p(F.abs(value))


def fit(examples: DataFrame, model_path: str) -> LogisticRegressionModel:
    """Train a model on the labelled examples and save it to a new path.

    One all-zero placeholder example is added per class. This has a negligible effect on a real
    fit, and keeps the model well defined when there are no examples or only one class.
    """
    labelled = examples.filter(all_not_null("label")).select("features", "label")
    (num_features,) = examples.select(F.size("features")).first() or (1,)
    placeholders = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features), F.col("id") == 1
    )
    training_df = labelled.union(placeholders).select(
        array_to_vector("features").alias("vector"), F.col("label").cast("double")
    )
    model = LogisticRegression(
        featuresCol="vector", regParam=_L2_PENALTY, tol=_TOLERANCE
    ).fit(training_df)
    model.save(model_path)
    logger.info("stored the fitted model in %s", model_path)
    return model


def load_model(model_path: str) -> LogisticRegressionModel:
    """Load a model saved by ``fit``."""
    return LogisticRegressionModel.load(model_path)


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Score the examples, replacing ``features`` with the positive-class ``probability``."""
    passthrough_cols = [
        name for name in examples.columns if name not in ("features", "known_at")
    ]
    scored = model.transform(examples.withColumn("vector", array_to_vector("features")))
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("probability")
    )


def backtest(
    examples: DataFrame, event_time: Column, cutoff: date, model_path: str
) -> DataFrame:
    """Train on labels known before ``cutoff`` and score examples with ``event_time >= cutoff``."""
    cutoff_ts = clock.timestamp_ntz_literal(cutoff)
    labelled = materialize(examples.filter(all_not_null("label")))
    label_as_of_cutoff = F.when(F.col("known_at") < cutoff_ts, F.col("label"))
    model = fit(labelled.withColumn("label", label_as_of_cutoff), model_path)
    return predict(model, labelled.filter(event_time >= cutoff_ts))
