"""Predict which customers will pay again within the prediction horizon.

The model is trained on a snapshot taken one horizon before the cutoff (flagged ``rehearsal``),
labelled by whether each customer returned before the cutoff. No later data leaks into training.

Logistic regression is used regardless of data size. A fixed prior keeps the fit well defined when
the training set is small, single-class or empty, and has less influence as the set grows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    ln,
    log1p,
    struct,
    var_pop,
    when,
)

from saleslens.functions.calendar import utc_day
from saleslens.functions.columns import all_not_null
from saleslens.plans.models.forecast import DEFAULT_CUTOFF, HORIZON_DAYS
from saleslens.sources import datasets
from saleslens.workspace import pin

# Synthetic customers that act as the prior: (past records, recent records, idle days, known days,
# return probability). Each has the same weight as one real customer.
_PRIOR_CUSTOMERS = (
    (1, 0, 90, 90, 0.15),
    (1, 1, 7, 7, 0.5),
    (3, 0, 45, 120, 0.3),
    (4, 1, 14, 120, 0.6),
    (12, 0, 60, 120, 0.15),
    (12, 3, 5, 120, 0.9),
)


@dataclass(frozen=True)
class PredictionMetrics:
    """ROC AUC and mean squared error of the predictions, plus the error of a base-rate baseline."""

    area_under_roc: float
    squared_error: float
    baseline_squared_error: float

    def __str__(self) -> str:
        return (
            f"area under the ROC curve {self.area_under_roc:.3f}; mean squared error "
            f"{self.squared_error:.4f}, against {self.baseline_squared_error:.4f} for a flat rate"
        )


def predict_return_probabilities(
    payments: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each pre-cutoff customer's probability of paying within ``horizon_days`` of the cutoff."""
    snapshots = pin(
        _build_customer_snapshots(payments, cutoff, horizon_days)
    ).withColumn("features", _feature_vector())
    training_df = snapshots.filter("rehearsal")
    scoring_df = snapshots.filter(~col("rehearsal"))

    examples = training_df.select("features", _label(), lit(1.0).alias("weight"))
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(examples.union(_build_prior_examples(payments.sparkSession)))
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(scoring_df).select(
        "customer_id", "past_records", "returned", probability
    )


def _build_customer_snapshots(
    payments: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Compute each customer's features and label as of the cutoff and as of one horizon earlier."""
    snapshot_date = date_sub(
        lit(cutoff), when(col("rehearsal"), horizon_days).otherwise(0)
    )
    age = col("age")
    return (
        payments.filter(all_not_null("customer_id", "payment_date"))
        .withColumn("rehearsal", explode(lit([True, False])))
        .withColumn("age", datediff(snapshot_date, utc_day("payment_date")))
        .groupBy("customer_id", "rehearsal")
        .agg(
            count_if(age > 0).alias("past_records"),
            count_if(age.between(1, horizon_days)).alias("recent_records"),
            F.min(when(age > 0, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            bool_or(age.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(col("past_records") > 0)
    )


def _feature_vector() -> Column:
    expected_payments_while_idle = (
        col("idle_days") * col("past_records") / col("known_days")
    )
    return array_to_vector(
        array(
            ln("past_records"),
            log1p("recent_records"),
            ln("idle_days"),
            ln("known_days"),
            log1p(expected_payments_while_idle),
        )
    )


def _label() -> Column:
    return col("returned").cast("double").alias("label")


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build a positive and a negative example per synthetic customer, weighted by probability."""
    rows = array([struct(*map(lit, customer)) for customer in _PRIOR_CUSTOMERS])
    columns = ("past_records", "recent_records", "idle_days", "known_days", "chance")
    customers = spark.range(1, numPartitions=1).select(inline(rows)).toDF(*columns)
    weight = when(col("returned"), col("chance")).otherwise(1 - col("chance"))
    labelled_df = customers.withColumn("returned", explode(lit([True, False])))
    return labelled_df.select(_feature_vector(), _label(), weight)


def evaluate_predictions(predictions: DataFrame) -> PredictionMetrics | None:
    """Evaluate predictions against actual outcomes. Return None if there are no customers."""
    outcomes = predictions.select("probability", _label())
    error = col("probability") - col("label")
    mse, baseline_mse = outcomes.agg(avg(error**2), var_pop("label")).first()
    if mse is None:
        return None
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        outcomes
    )
    return PredictionMetrics(auc, mse, baseline_mse)


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which customers pay again within four weeks of the cutoff and print the metrics."""
    predictions = predict_return_probabilities(
        datasets.history(spark, data_dir), cutoff
    )
    print(evaluate_predictions(predictions) or "no customer paid before the cutoff")
    return predictions
