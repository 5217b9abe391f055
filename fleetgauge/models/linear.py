"""Linear and logistic regression: fitted by Spark ML, applied as plain SQL expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array


@dataclass(frozen=True)
class LinearModel:
    weights: Mapping[str, float]
    intercept: float
    logistic: bool

    def prediction(self) -> str:
        """Return a SQL expression that computes the predicted value or probability from the feature columns."""
        score = " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{w!r}D * {name}" for name, w in self.weights.items()),
            ]
        )
        return f"1 / (1 + exp(-({score})))" if self.logistic else f"({score})"


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    logistic: bool = False,
    weight: str = "1",
) -> LinearModel:
    """Regress the SQL expression `label` on finite, non-null feature columns, with a small ridge penalty.

    Rows with a null label are skipped. If the label or every feature is constant, returns an intercept-only
    model. The input is scanned once per iteration, so it should be materialized first.
    """
    examples = df.selectExpr(
        *features, f"double({label}) AS label", f"double({weight}) AS weight"
    )
    examples = examples.filter("label IS NOT NULL")
    variation_checks = [
        f"min({name}) < max({name}) AS {name}" for name in (*features, "label")
    ]
    stats = examples.selectExpr(
        "zeroifnull(sum(weight)) AS n",
        "zeroifnull(sum(weight * label)) AS total",
        *variation_checks,
    )
    stats = stats.first()
    varying_features = [name for name in features if stats[name]]
    if not varying_features or not stats.label:
        intercept = (
            log((stats.total + 1) / (stats.n - stats.total + 1))
            if logistic
            else stats.total / (stats.n or 1)
        )
        return LinearModel({}, intercept, logistic)

    family = "binomial" if logistic else "gaussian"
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1 / stats.n, tol=1e-3
    )
    training_df = examples.select(
        array_to_vector(array(*varying_features)).alias("features"), "label", "weight"
    )
    model = regression.fit(training_df)
    return LinearModel(
        dict(zip(varying_features, model.coefficients.tolist(), strict=True)),
        model.intercept,
        logistic,
    )
