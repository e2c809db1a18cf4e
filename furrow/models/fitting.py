"""MLlib training helpers. Models are returned as column expressions, so scoring stays in generated code."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default train/test split: models are trained on days before this date and tested on the rest.
TEST_START_DATE = "2025-04-08"

# Minimal ridge penalty to keep the fit solvable with collinear features or perfect separation.
_REG_PARAM = 1e-4


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, fallback: Column
) -> Column:
    """Return the least-squares prediction of ``label_col``, or ``fallback`` if the label or all features lack variance."""
    return _fit_glm(train_df, feature_cols, label_col, "gaussian", fallback)


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, fallback: Column
) -> Column:
    """Return the probability that ``label_col`` is true, or ``fallback`` if the label or all features lack variance."""
    return _fit_glm(train_df, feature_cols, label_col, "binomial", fallback)


def print_error_metrics(
    job_name: str, scored_df: DataFrame, **metric_exprs: str
) -> None:
    """Evaluate and print aggregate error metrics over a model's test set."""
    metrics = scored_df.selectExpr(
        *(f"round({expr}, 4) AS {name}" for name, expr in metric_exprs.items())
    ).first()
    print(
        f"{job_name}, test period: "
        + ", ".join(f"{name} = {metrics[name]}" for name in metric_exprs)
    )


def _fit_glm(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: str,
    fallback: Column,
) -> Column:
    labelled_df = train_df.selectExpr(*feature_cols, f"double({label_col}) AS label")
    has_variance = labelled_df.selectExpr(
        *(f"min({name}) < max({name}) AS {name}" for name in labelled_df.columns)
    ).first()
    non_constant_cols = [name for name in feature_cols if has_variance[name]]
    if not (has_variance.label and non_constant_cols):
        return fallback
    vectors_df = VectorAssembler(
        inputCols=non_constant_cols, outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-3
    ).fit(vectors_df)
    linear_predictor = sum(
        (
            F.col(name) * float(weight)
            for name, weight in zip(non_constant_cols, model.coefficients)
        ),
        model.intercept,
    )
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
