"""Least-squares regression, fitted independently for each of many groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A predictor is treated as collinear if its RMS after orthogonalisation is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-8


def fit_least_squares(
    df: DataFrame, key: str, predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit a linear model per key, returning ``size``, ``intercept``, a coefficient named after each predictor, and ``rmse``.

    All outputs except ``size`` are null if the predictors are linearly dependent. The fit
    uses modified Gram-Schmidt orthogonalisation, which is more numerically stable than
    the normal equations. All rows of a key are processed in one task, so they should be
    pre-aggregated, for example to hourly means.
    """
    over_clause = f"OVER (PARTITION BY {key})"
    basis = ["intercept", *predictors]
    columns = [*basis, target]
    df = df.selectExpr(key, "1D AS intercept", *predictors, target)
    for next_index, basis_col in enumerate(basis, 1):
        remaining_cols = columns[next_index:]
        squared_norm = f"sum({basis_col} * {basis_col}) {over_clause}"
        projections = {
            f"{name}_on_{basis_col}": F.expr(
                f"try_divide(sum({name} * {basis_col}) {over_clause}, {squared_norm})"
            )
            for name in remaining_cols
        }
        df = df.withColumns(projections)
        df = df.withColumns(
            {
                name: F.expr(f"{name} - {name}_on_{basis_col} * {basis_col}")
                for name in remaining_cols
            }
        )

    is_full_rank = " AND ".join(
        f"sqrt(avg({name} * {name})) >= {_COLLINEARITY_TOLERANCE}"
        for name in predictors
    )
    fits = df.groupBy(key).agg(
        F.expr("count(*) AS size"),
        F.expr(f"{is_full_rank} AS independent"),
        F.expr(f"sqrt(avg({target} * {target})) AS rmse"),
        *(
            F.expr(f"first({name}) AS {name}")
            for name in df.drop(key, *columns).columns
        ),
    )
    for index in reversed(range(len(basis))):
        basis_col = basis[index]
        solved_terms = "".join(
            f" - {name} * {name}_on_{basis_col}" for name in basis[index + 1 :]
        )
        fits = fits.withColumn(
            basis_col, F.expr(f"{target}_on_{basis_col}{solved_terms}")
        )
    return fits.selectExpr(
        key,
        "size",
        *(f"if(independent, {name}, NULL) AS {name}" for name in [*basis, "rmse"]),
    )
