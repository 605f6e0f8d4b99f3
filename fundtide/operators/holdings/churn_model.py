"""Predict which clients will churn within a horizon of a few months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns, with_global_aggregates
from fundtide.functions.calendar import calendar_months_between
from fundtide.operators.holdings.movements import with_adjacent_snapshots
from fundtide.storage import checkpoint, stage

# Balance differences within this tolerance count as unchanged.
_UNITS_DECREASED = "units < previous_units - 1e-6"
_UNITS_INCREASED = "units > previous_units + 1e-6"


def _event_rate(event_column: str, condition: str) -> str:
    return f"coalesce(sum({event_column}) FILTER (WHERE {condition}) / sum(rows) FILTER (WHERE {condition}), 0D)"


# Per-client model features. `age` is the number of months before the prediction month. It is
# negative for later months, which features must not read, to avoid target leakage.
FEATURES = {
    "breadth": "ln(sum(rows) FILTER (WHERE age = 0))",
    "tenure": "log1p(max(age))",
    "emptied": _event_rate("emptied", "age = 0"),
    "opened": _event_rate("opened", "age = 0"),
    "rose": _event_rate("rose", "age = 0"),
    "fell": _event_rate("fell", "age = 0"),
    "fell_a_month_before": _event_rate("fell", "age = 1"),
    "fell_two_months_before": _event_rate("fell", "age = 2"),
    "ever_rose": _event_rate("rose", "age >= 0"),
    "ever_fell": _event_rate("fell", "age >= 0"),
}


def _aggregate_monthly_activity(holdings: DataFrame) -> DataFrame:
    return aggregate(
        with_adjacent_snapshots(holdings),
        ["client_id", "month"],
        rows="count(*)",
        emptied="count_if(abs(units) < 1e-6)",
        opened="count_if(previous_units IS NULL)",
        rose=f"count_if({_UNITS_INCREASED})",
        fell=f"count_if({_UNITS_DECREASED})",
    )


def _build_examples(
    activity: DataFrame, months_ahead: int, training_periods: int
) -> DataFrame:
    """Build features and labels for the clients present in each `period`, where 0 is the latest."""
    period_activity = with_global_aggregates(activity, latest="max(month)").selectExpr(
        "*", f"explode(sequence(0, {training_periods:d})) AS period"
    )
    age_expr = f"{calendar_months_between('month', 'latest')} - {months_ahead:d} * (period + 1)"
    examples = aggregate(
        with_sql_columns(period_activity, age=age_expr).filter(
            f"age >= -{months_ahead}"
        ),
        ["client_id", "period"],
        is_present="bool_or(age = 0)",
        has_left=f"NOT bool_or(age = -{months_ahead})",
        **FEATURES,
    )
    return examples.filter("is_present")


def _fit_score_expression(training_data: DataFrame) -> str:
    """Fit a logistic regression and return its churn probability as SQL over `FEATURES`.

    Falls back to the Laplace-smoothed churn rate if either class is missing from the training data.
    """
    num_examples, num_churned = training_data.selectExpr(
        "count(*)", "count_if(has_left)"
    ).first()
    if num_churned in (0, num_examples):
        return f"{(num_churned + 1) / (num_examples + 2)!r}D"
    labelled = with_sql_columns(
        training_data,
        label="double(has_left)",
        features=f"array({', '.join(FEATURES)})",
    )
    vectorised = labelled.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1 / num_examples, tol=1e-4).fit(vectorised)
    terms = (
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"


def predict_churn(
    holdings: DataFrame, months_ahead: int = 3, training_periods: int = 2
) -> DataFrame:
    """Score clients as of `months_ahead` before the latest month, with the actual `has_left` label.

    The model is trained on earlier months whose labels were known by the scoring month, so no later
    data leaks into `churn_score`. `training_periods` limits the training set to all clients from
    that many earlier months, spaced `months_ahead` apart. Features always use a client's full
    history, and every client present in the scoring month is scored.
    """
    activity = stage(_aggregate_monthly_activity(holdings))
    examples = checkpoint(_build_examples(activity, months_ahead, training_periods))
    score_expr = _fit_score_expression(examples.filter("period > 0"))
    scoring_data = examples.filter("period = 0")
    return scoring_data.selectExpr(
        "client_id", f"{score_expr} AS churn_score", "has_left"
    )
