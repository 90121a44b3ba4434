"""Impute missing magnitudes and spectral classes so that every star can be drawn.

Stars whose `hip` is divisible by 5 form the holdout set, which is used to evaluate both the model
and a simple baseline.
"""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr, lit

from zenithal.functions.formulas import (
    select_columns,
    clamp,
    derive_columns,
    double,
    is_finite,
    struct_expr,
)

# Raw columns that the models need in addition to those of the stars table.
EXTRA_INPUTS = ("e_plx", "b_v", "inst_mag", "sp_type")

IS_HOLDOUT = "hip % 5 = 0"

# Ordered from hottest to coolest.
SPECTRAL_CLASSES = "OBAFGKM"

# Features for spectral classification. The difference between the two magnitudes is redundant with
# colour, so it is used only where colour is missing.
FEATURE_EXPRS = {
    "redness": "colour",
    "band_difference": "IF(colour IS NULL, visual - instrument, NULL)",
    "reduced_motion": "coalesce(visual, instrument) + 5 * speed / ln(10)",
}


@dataclass(frozen=True)
class ModelResult:
    """Predictions for holdout and unlabelled stars, with error metrics on the holdout set."""

    predictions: DataFrame
    n_held_out: int
    model_error: float | None
    baseline_error: float | None

    def report(self) -> DataFrame:
        """Return the holdout metrics as a single-row DataFrame."""
        return self.predictions.sparkSession.range(0, 1, 1, 1).select(
            lit(self.n_held_out).cast("long").alias("n_held_out"),
            lit(self.model_error).cast("double").alias("model_error"),
            lit(self.baseline_error).cast("double").alias("baseline_error"),
        )


def _with_features(stars: DataFrame) -> DataFrame:
    """Add model features, clamped to keep predictions finite. Missing or non-finite values are null."""

    def clamp_or_null(value: str, low: float, high: float) -> str:
        return f"IF({is_finite(value)}, {clamp(value, low, high)}, NULL)"

    return derive_columns(
        stars,
        visual=clamp_or_null("magnitude", -30, 40),
        instrument=clamp_or_null("inst_mag", -30, 40),
        colour=clamp_or_null("b_v", -1, 4),
        nearness=f"ln({clamp_or_null('parallax_mas', 1, 10_000)})",
        uncertainty=f"ln({clamp_or_null('e_plx', 0.01, 1000)})",
        motion="sqrt(pow(ra_mas_per_year, 2) + pow(dec_mas_per_year, 2))",
        speed=f"ln({clamp_or_null('motion', 1, 100_000)})",
    )


def learn_magnitudes(stars: DataFrame) -> ModelResult:
    """Predict visual magnitude by linear regression and report mean absolute errors.

    The model corrects the instrument magnitude by a cubic in colour. Stars with no instrument
    magnitude get separate terms, so their much larger errors do not distort that fit. The
    baseline adds the mean correction. Both are evaluated where instrument and colour are non-null.
    """
    features = derive_columns(
        _with_features(stars),
        is_held_out=f"magnitude IS NOT NULL AND {IS_HOLDOUT}",
        correction="visual - coalesce(instrument, 0)",
    )
    # A feature raised to the power 0 acts as a non-null indicator.
    calibration_terms = [
        "1",
        "instrument",
        *(f"pow(colour, {power})" for power in range(4)),
    ]
    fallback_features = ("colour", "nearness", "uncertainty", "speed")
    fallback_terms = [
        f"pow({feature}, {power})"
        for feature in fallback_features
        for power in range(2)
    ]
    terms = [
        f"IF(instrument IS NULL, 0D, coalesce({term}, 0))" for term in calibration_terms
    ]
    terms += [
        f"IF(instrument IS NULL, coalesce({term}, 0), 0D)" for term in fallback_terms
    ]

    training = features.filter("magnitude IS NOT NULL AND NOT is_held_out")
    n_training, mean_correction = training.selectExpr(
        "count(*)", "coalesce(avg(IF(instrument IS NULL, NULL, correction)), 0)"
    ).first()
    correction = _fit_linear(training, terms, "correction") if n_training else "0D"
    scored = derive_columns(
        features, predicted_magnitude=f"coalesce(instrument, 0) + {correction}"
    )
    evaluation_set = scored.filter(
        "is_held_out AND instrument IS NOT NULL AND colour IS NOT NULL"
    )
    metrics = evaluation_set.selectExpr(
        "count(*)",
        "avg(abs(predicted_magnitude - magnitude))",
        f"avg(abs(instrument + {double(mean_correction)} - magnitude))",
    )
    predictions = scored.filter("is_held_out OR magnitude IS NULL")
    return ModelResult(
        predictions.select("hip", "is_held_out", "predicted_magnitude"),
        *metrics.first(),
    )


def _fit_linear(training: DataFrame, terms: list[str], label_column: str) -> str:
    """Fit a linear model in one pass and return it as a SQL expression, so scoring stays in codegen."""
    term_exprs = {f"term{i}": term for i, term in enumerate(terms)}
    assembler = VectorAssembler(inputCols=list(term_exprs), outputCol="features")
    regression = LinearRegression(labelCol=label_column, solver="normal", regParam=1e-6)
    model = regression.fit(
        assembler.transform(select_columns(training, label_column, **term_exprs))
    )
    # Round away floating-point differences caused by nondeterministic summation order across tasks.
    weights = (
        double(round(weight, 6)) for weight in (model.intercept, *model.coefficients)
    )
    return " + ".join(
        f"{weight} * {term}" for weight, term in zip(weights, ["1", *terms])
    )


def learn_spectral_classes(stars: DataFrame) -> ModelResult:
    """Predict spectral class by Gaussian naive Bayes and report misclassification rates.

    The model is fitted in a single aggregation and ignores missing features. The baseline always
    predicts the majority class.
    """
    class_literals = ", ".join(f"'{letter}'" for letter in SPECTRAL_CLASSES)
    features = derive_columns(
        _with_features(stars),
        label=f"IF(left(sp_type, 1) IN ({class_literals}), left(sp_type, 1), NULL)",
        is_held_out=f"label IS NOT NULL AND {IS_HOLDOUT}",
        **FEATURE_EXPRS,
    )
    moments = [
        expr(f"{agg}({feature}) AS {agg}_{feature}")
        for feature in FEATURE_EXPRS
        for agg in ("avg", "var_pop")
    ]
    training = features.filter("label IS NOT NULL AND NOT is_held_out").groupBy("label")
    class_stats = sorted(training.agg(count("*").alias("n_stars"), *moments).collect())

    majority_class = (
        max(class_stats, key=lambda stats: stats.n_stars).label if class_stats else "G"
    )
    scores = [
        struct_expr(score=_log_posterior(stats, class_stats), letter=f"'{stats.label}'")
        for stats in class_stats
    ]
    prediction_expr = (
        f"array_max(array({', '.join(scores)})).letter"
        if class_stats
        else f"'{majority_class}'"
    )
    scored = derive_columns(features, predicted_class=prediction_expr)
    metrics = scored.filter("is_held_out").selectExpr(
        "count(*)",
        "avg(int(predicted_class != label))",
        f"avg(int('{majority_class}' != label))",
    )
    predictions = scored.filter("is_held_out OR label IS NULL")
    return ModelResult(
        predictions.select("hip", "is_held_out", "predicted_class"), *metrics.first()
    )


def _log_posterior(stats: Row, all_class_stats: list[Row]) -> str:
    terms = [double(math.log(stats.n_stars))]
    for feature in FEATURE_EXPRS:
        if all(other[f"avg_{feature}"] is not None for other in all_class_stats):
            mean = double(stats[f"avg_{feature}"])
            variance = double(stats[f"var_pop_{feature}"] + 1e-4)
            neg_log_likelihood = (
                f"pow({feature} - {mean}, 2) * (0.5D / {variance}) + ln({variance}) / 2"
            )
            terms.append(f"coalesce({neg_log_likelihood}, 0)")
    return " - ".join(terms)
