"""Trip duration and cancellation models, using features available at request time.

Both models use a few low-cardinality features, so the training trips are aggregated exactly, in a
single pass, into one weighted sample per feature combination before fitting with MLlib. This is
equivalent to fitting on individual trips. The sample count is bounded by the column types regardless
of trip volume, and the samples don't depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.dates import is_rush_hour
from tripmill.functions.numbers import ratio
from tripmill.functions.trips import is_cancelled, is_completed, trip_seconds
from tripmill.scratch import stage

_SECONDS_PER_DAY = 24 * 60 * 60

# Requests from midnight until this hour count as night requests.
_NIGHT_END_HOUR = 5

# Doubles are summed as integer multiples of this unit, because integer sums are order-independent.
_FIXED_POINT_UNIT = 1e-6

# MLlib merges partial sums in nondeterministic order. Rounding removes the floating-point noise between runs.
_COEFFICIENT_DECIMALS = 8


@dataclass(frozen=True)
class LinearCoefficients:
    """The fitted intercept and slopes of a linear model, with slopes keyed by feature name."""

    intercept: float
    slopes: dict[str, float]

    def at(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (features[name] * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def _fit(
    estimator: LinearRegression | LogisticRegression, samples: DataFrame
) -> LinearCoefficients | None:
    """Fit ``estimator`` on weighted samples and return its coefficients, or None if there are no samples.

    Every column other than ``label`` and ``weight`` is treated as a feature.
    """
    # Floating-point sums are order-dependent, so make the row order within each partition deterministic.
    sorted_samples = stage(
        samples.repartition(*samples.columns).sortWithinPartitions(*samples.columns)
    )
    if sorted_samples.isEmpty():
        return None
    feature_names = [
        name for name in samples.columns if name not in ("label", "weight")
    ]
    model = estimator.setWeightCol("weight").fit(
        sorted_samples.withColumn("features", array_to_vector(F.array(*feature_names)))
    )
    raw_coefficients = (model.intercept, *model.coefficients)
    intercept, *slopes = (
        round(float(value), _COEFFICIENT_DECIMALS) for value in raw_coefficients
    )
    return LinearCoefficients(intercept, dict(zip(feature_names, slopes)))


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Return completed trips with a non-negative distance and a positive duration of at most one day."""
    seconds = trip_seconds()
    return trips.filter(
        is_completed()
        & (F.col("distance_km") >= 0)
        & (seconds > 0)
        & (seconds <= _SECONDS_PER_DAY)
    )


def _duration_features() -> dict[str, Column]:
    distance = F.col("distance_km").cast("double")
    return {
        "km": distance,
        "rush_hour_km": F.when(
            is_rush_hour(F.hour("requested_at")), distance
        ).otherwise(0.0),
    }


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of trip duration in minutes on distance, with a rush-hour interaction term."""

    line: LinearCoefficients | None

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on completed trips with a plausible distance and duration."""
        features = (
            feature.alias(name) for name, feature in _duration_features().items()
        )
        mean_minutes = ratio(F.sum(trip_seconds()), F.count("*") * 60)
        samples = (
            filter_plausible_trips(trips)
            .groupBy(*features)
            .agg(mean_minutes.alias("label"), F.count("*").alias("weight"))
        )
        return cls(_fit(LinearRegression(solver="normal", regParam=1e-9), samples))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which is null only if the training set was empty."""
        minutes = (
            F.greatest(self.line.at(_duration_features()), F.lit(0))
            if self.line
            else F.lit(None)
        )
        return trips.withColumn("predicted_minutes", minutes.cast("double"))


def _risk_features() -> dict[str, Column]:
    hour = F.hour("requested_at")
    surge = F.col("surge_multiplier")
    features = {
        # The signed log transform preserves order but stops a few mistyped outliers from flattening the slope.
        "log_surge": F.signum(surge) * F.log1p(F.abs(surge)),
        "log_distance": F.rint(F.log1p(F.greatest("distance_km", F.lit(0))) * 10) / 10,
        "rush_hour": is_rush_hour(hour),
        "night": hour < _NIGHT_END_HOUR,
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on surge, distance and time of day, plus a per-driver random effect."""

    line: LinearCoefficients | None
    tendencies: DataFrame | None

    @classmethod
    def fit(cls, trips: DataFrame) -> CancellationModel:
        """Fit the model on all rows of ``trips``."""
        features = (feature.alias(name) for name, feature in _risk_features().items())
        samples = trips.groupBy(
            *features, is_cancelled().cast("double").alias("label")
        ).agg(F.count("*").alias("weight"))
        coefficients = _fit(LogisticRegression(regParam=1e-4), samples)
        return cls(
            coefficients,
            _estimate_driver_effects(trips, coefficients) if coefficients else None,
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of cancellation, which is null only if the training set was empty."""
        if self.line is None:
            return trips.withColumn("risk", F.lit(None).cast("double"))
        risk = _sigmoid(self.line.at(_risk_features()) + F.zeroifnull("tendency"))
        return trips.join(self.tendencies, "driver_id", "left").select(
            *trips.columns, risk.alias("risk")
        )


def _estimate_driver_effects(
    trips: DataFrame, coefficients: LinearCoefficients
) -> DataFrame:
    """Estimate each driver's log-odds offset (``tendency``) from observed minus expected cancellations.

    Shrinkage towards zero is stronger when a driver has few trips or the between-driver variance is low.
    """
    expected = F.col("expected")
    driver_residuals = stage(
        trips.withColumn("expected", _sigmoid(coefficients.at(_risk_features())))
        .groupBy("driver_id")
        .agg(
            _deterministic_sum(is_cancelled().cast("double") - expected).alias(
                "excess"
            ),
            _deterministic_sum(expected * (1 - expected)).alias("variance"),
        )
    )
    excess = F.col("excess")
    variance = F.col("variance")
    # Under sampling noise alone, excess^2 / variance averages 1; overdispersion reflects between-driver variance.
    driver_variance_expr = ratio(
        _deterministic_sum(ratio(excess * excess, variance) - 1),
        _deterministic_sum(variance),
    )
    driver_variance = min(
        max(driver_residuals.agg(driver_variance_expr).first()[0] or 0.0, 0.0), 1.0
    )
    return driver_residuals.select(
        "driver_id",
        (excess * driver_variance / (variance * driver_variance + 1)).alias("tendency"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _deterministic_sum(value: Column) -> Column:
    return F.sum(F.rint(value / _FIXED_POINT_UNIT).cast("bigint")) * _FIXED_POINT_UNIT
