"""Compare approximate aggregates with exact results, and models with simple baselines on held-out trips."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from tests.builders import collect_column, create_df, collect_rows, trip
from tests.comparison import run_sql
from tripmill.plans.analytics import queries
from tripmill.plans.analytics.models import CancellationModel, DurationModel
from tripmill.plans.analytics.trips import estimate_active_users
from tripmill.plans.operational.tables import TRIPS
from tripmill.plans.rides.queries import approx_fare_percentiles
from tripmill.plans.rides.reports import estimate_city_fare_quantiles
from tripmill.sources.dataset import read_table

MODELS = [(DurationModel, "predicted_minutes"), (CancellationModel, "risk")]


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sample_trips(sample_data) -> pd.DataFrame:
    sql = """
        SELECT trip_id, status, requested_at < TIMESTAMP '2026-01-01' AS is_past,
               CAST(distance_km AS DOUBLE) AS km, CAST(surge_multiplier AS DOUBLE) AS surge,
               (epoch_us(completed_at) - epoch_us(requested_at)) / 60e6 AS minutes
        FROM trips ORDER BY trip_id
    """
    return run_sql(sql, sample_data).to_pandas()


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    labels = np.asarray(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT passenger_id), count(DISTINCT driver_id)
        FROM (SELECT *, strftime(requested_at, '%Y-%m') AS month FROM trips)
        GROUP BY ROLLUP (month) HAVING count(*) > 0 ORDER BY 1
    """
    exact_rows = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    approx_rows = collect_rows(queries.approx_active_people(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_active_users_are_accurate_at_high_cardinality(spark):
    month_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_ym_interval(0, int(id DIV 300000)) AS requested_at"
    trips_df = spark.range(600_000).selectExpr(
        "id AS passenger_id", "pmod(id, 200000) AS driver_id", month_expr
    )
    (totals,) = collect_rows(
        estimate_active_users(trips_df).where("period = 'all'"),
        "approx_passengers",
        "approx_drivers",
    )
    assert totals == pytest.approx((600_000, 200_000), rel=0.02)


def test_approx_percentiles_are_observed_fares_within_rank_tolerance(spark, data_dir):
    cities = run_sql(
        "SELECT pickup_city, list(fare_amount) AS fares FROM rides GROUP BY ALL",
        data_dir,
    ).to_pylist()
    estimates = {
        row.pickup_city: row
        for row in approx_fare_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(cities)
    for city in cities:
        fares, row = city["fares"], estimates[city["pickup_city"]]
        assert row.ride_count == len(fares)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in fares
            assert (
                sum(fare < estimate for fare in fares)
                <= (quantile + 0.005) * len(fares) + 1
            )
            assert (
                sum(fare <= estimate for fare in fares)
                >= (quantile - 0.005) * len(fares) - 1
            )


def test_approx_percentiles_are_accurate_when_merged_across_partitions(spark):
    fare_expr = "CAST(pmod(id * 7919, 200000) AS DECIMAL(10,2)) AS fare_amount"
    rides_df = spark.range(200_000, numPartitions=16).selectExpr(
        "'Northport' AS pickup_city", fare_expr
    )
    (estimates,) = collect_rows(
        estimate_city_fare_quantiles(rides_df, {"p50": 0.5, "p99": 0.99}), "p50", "p99"
    )
    assert list(map(float, estimates)) == pytest.approx([99_999, 197_999], abs=200)


def test_duration_model_outperforms_distance_only_baseline(
    spark, sample_data, sample_trips
):
    valid_pdf = sample_trips.query(
        "status == 'completed' and km >= 0 and 0 < minutes <= 1440"
    )
    train_pdf = valid_pdf[valid_pdf.is_past]
    test_pdf = valid_pdf[~valid_pdf.is_past]
    predictions_pdf = (
        queries.trip_duration_model(spark, sample_data).orderBy("trip_id").toPandas()
    )
    assert predictions_pdf.trip_id.tolist() == test_pdf.trip_id.tolist()
    assert predictions_pdf.actual_minutes.tolist() == pytest.approx(
        test_pdf.minutes.tolist()
    )

    baseline = np.polyval(np.polyfit(train_pdf.km, train_pdf.minutes, 1), test_pdf.km)
    actual = test_pdf.minutes.to_numpy()
    assert np.linalg.norm(predictions_pdf.predicted_minutes - actual) < np.linalg.norm(
        baseline - actual
    )


def test_cancellation_model_outperforms_surge_only_baseline_and_is_calibrated(
    spark, sample_data, sample_trips
):
    train_pdf = sample_trips[sample_trips.is_past]
    test_pdf = sample_trips[~sample_trips.is_past]
    predictions_pdf = (
        queries.cancellation_risk_model(spark, sample_data)
        .orderBy("trip_id")
        .toPandas()
    )
    assert predictions_pdf.trip_id.tolist() == test_pdf.trip_id.tolist()
    assert (
        predictions_pdf.was_cancelled.tolist()
        == (test_pdf.status == "cancelled").tolist()
    )

    assert roc_auc(predictions_pdf.risk, predictions_pdf.was_cancelled) > roc_auc(
        test_pdf.surge, predictions_pdf.was_cancelled
    )
    assert predictions_pdf.risk.mean() == pytest.approx(
        (train_pdf.status == "cancelled").mean(), abs=0.02
    )


@pytest.mark.parametrize(
    ("surge", "status"),
    [
        ("least(surge_multiplier + 4, 99)", "status"),
        (
            "1 + pmod(xxhash64(trip_id), 901) / 100",
            "if(pmod(xxhash64(trip_id, 1), 1000) < 60 * surge_multiplier, 'cancelled', 'completed')",
        ),
    ],
)
def test_cancellation_model_distinguishes_high_surge_multipliers(
    spark, sample_data, surge, status
):
    trips_df = read_table(spark, sample_data, TRIPS).withColumn(
        "surge_multiplier", F.expr(surge).cast("decimal(4,2)")
    )
    trips_df = trips_df.withColumn("status", F.expr(status))
    is_train = F.year("requested_at") < 2026
    predictions_df = CancellationModel.fit(trips_df.where(is_train)).predict(
        trips_df.where(~is_train)
    )
    risks, surges, labels = zip(
        *collect_rows(
            predictions_df, "risk", "surge_multiplier", F.col("status") == "cancelled"
        )
    )
    assert roc_auc(risks, labels) > roc_auc(list(map(float, surges)), labels) - 0.01


@pytest.mark.parametrize(("model", "column"), MODELS)
def test_predictions_do_not_depend_on_partitioning(spark, sample_data, model, column):
    trips_df = read_table(spark, sample_data, TRIPS)
    expected, actual = (
        collect_rows(model.fit(df).predict(trips_df), "trip_id", column)
        for df in (trips_df, trips_df.repartition(7))
    )
    assert expected == actual


@pytest.mark.parametrize("model", [DurationModel, CancellationModel])
def test_fit_is_distributed_and_deterministic(
    spark, sample_data, many_partitions, monkeypatch, model
):
    partition_counts, original_fit = [], Estimator.fit

    def spy_fit(estimator, train_df):
        partition_counts.append(
            train_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    trips_df = read_table(spark, sample_data, TRIPS)
    assert model.fit(trips_df).line == model.fit(trips_df.repartition(7)).line
    assert min(partition_counts) > 1


@pytest.mark.parametrize(("model", "column"), MODELS)
def test_outlier_predictions_are_within_valid_range(spark, awkward_data, model, column):
    trips_df = read_table(spark, awkward_data, TRIPS)
    predictions = np.array(
        collect_column(model.fit(trips_df).predict(trips_df), column)
    )
    assert np.isfinite(predictions).all() and predictions.min() >= 0
    assert column != "risk" or predictions.max() <= 1


@pytest.mark.parametrize(
    ("model", "column", "training", "expected"),
    [
        (DurationModel, "predicted_minutes", [], None),
        (DurationModel, "predicted_minutes", [trip(1)], 30),
        (CancellationModel, "risk", [], None),
        (CancellationModel, "risk", [trip(1)], 0),
        (CancellationModel, "risk", [trip(1, status="cancelled")], 1),
        (CancellationModel, "risk", [trip(1), trip(2, status="cancelled")], 0.5),
    ],
)
def test_models_handle_empty_or_minimal_training_data(
    spark, model, column, training, expected
):
    predictions_df = model.fit(create_df(spark, TRIPS, training)).predict(
        create_df(spark, TRIPS, [trip(9, distance_km="80")])
    )
    assert collect_column(predictions_df, column) == [pytest.approx(expected, abs=1e-6)]
