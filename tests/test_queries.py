"""Compare each standard query with its reference SQL on sample, edge-case and empty datasets."""

import re

import pytest

from tests.builders import get_query_plan
from tests.comparison import running_ahead
from tripmill.plans.analytics import queries as analytics
from tripmill.plans.movies import queries as movies
from tripmill.plans.rides import queries as rides
from tripmill.plans.warehouse import queries as warehouse

# These queries return approximate results, so their accuracy is tested separately.
APPROXIMATE_QUERIES = [
    rides.approx_fare_percentiles,
    analytics.approx_active_people,
    analytics.trip_duration_model,
    analytics.cancellation_risk_model,
]


@pytest.fixture(scope="module", params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    with running_ahead(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("query", [warehouse.dim_passenger_cohort])
def test_surrogate_keys_increase_across_loads(query, outcomes):
    passengers = outcomes[query].result().rows.sort_by("passenger_key").to_pydict()
    assert passengers["load_run"] == sorted(passengers["load_run"])
    assert all(key > 0 for key in passengers["passenger_key"])
