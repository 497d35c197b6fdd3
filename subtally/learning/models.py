"""Fit linear models with MLlib and evaluate their predictions.

A fitted model is returned as a column expression, so scoring is a plain projection that Spark
compiles together with the feature logic.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    try_divide,
)

from subtally.functions.columns import ColumnOrName, as_column, alias_columns
from subtally.session import checkpoint

log = logging.getLogger(__name__)

# Fits normally converge well before this iteration limit; reaching it logs a warning.
MAX_SOLVER_PASSES = 100

# A small L2 penalty keeps the fit solvable when features are constant or collinear.
_L2_REG_PARAM = 1e-3

# Scores that are equal at this precision count as ties when computing ROC AUC.
_SCORE_DECIMALS = 4


def build_training_set(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: ColumnOrName | int = 1,
) -> DataFrame:
    """Convert examples to MLlib's schema, checkpointed so solver iterations don't recompute them."""
    feature_vector = array_to_vector(array(*map(_number, features)))
    columns = alias_columns(
        features=feature_vector, label=_number(label), weight=_number(weight)
    )
    return checkpoint(examples.select(*columns))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], outcome: str
) -> Column:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    training = build_training_set(examples, features, outcome)
    num_examples, num_positives = training.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    # Iteratively reweighted least squares needs a few iterations; gradient methods need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_REG_PARAM, tol=1e-3, maxIter=MAX_SOLVER_PASSES
    ).fit(training)
    if model.summary.numIterations >= MAX_SOLVER_PASSES:
        log.warning(
            "The model of %s did not converge in %d passes.", outcome, MAX_SOLVER_PASSES
        )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], amount: str, weight: Column
) -> Column:
    """Fit weighted least squares without an intercept, in one pass. Predictions are floored at 0."""
    training = build_training_set(examples, features, amount, weight)
    if training.where(col("label") != 0).isEmpty():
        return lit(0.0)
    estimator = GeneralizedLinearRegression(
        fitIntercept=False, regParam=_L2_REG_PARAM, weightCol="weight"
    )
    return greatest(_linear_predictor(estimator.fit(training), features), lit(0.0))


def evaluate_classifier(scored: DataFrame, score_col: str, outcome: str) -> DataFrame:
    """Return one row of metrics for the labelled examples: count, ROC AUC, mean score and observed
    positive rate. For a calibrated model, the mean score matches the positive rate.
    """
    positives = col("hits")
    negatives = col("misses")
    counts_by_score = (
        scored.where(col(outcome).isNotNull())
        .groupBy(F.round(score_col, _SCORE_DECIMALS).alias("score"))
        .agg(
            *alias_columns(
                hits=count_if(outcome),
                misses=count_if(~col(outcome)),
                sum=F.sum(score_col),
            )
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
        )
    )
    num_examples = F.sum(positives + negatives)
    return counts_by_score.agg(
        *alias_columns(
            cases=coalesce(num_examples, lit(0)),
            auc=try_divide(
                F.sum(positives * col("outranked")),
                F.sum(positives) * 1.0 * F.sum(negatives),
            ),
            mean_score=F.sum("sum") / num_examples,
            observed_share=F.sum(positives) / num_examples,
        )
    )


def _linear_predictor(
    model: GeneralizedLinearRegressionModel, features: Sequence[str]
) -> Column:
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (_number(feature) * weight for feature, weight in terms), lit(model.intercept)
    )


def _number(value: ColumnOrName | int) -> Column:
    return as_column(value).cast("double")
