from datetime import date, datetime, timezone
from functools import partial

import pytest

from tests.builders import evaluate
from tripmill.functions import dates

# This local time does not exist in the session time zone because it falls in the DST gap.
DST_GAP_TIMESTAMP = "2024-03-10 02:30:00"

CASES = {
    "labels": (
        dates.display_label,
        {
            "2024-03-04 08:12:59": "Mar 04, 2024 08:12 AM",
            "2024-03-04 21:50:00": "Mar 04, 2024 09:50 PM",
            "2024-03-04 00:00:00": "Mar 04, 2024 12:00 AM",
            "2024-09-04 12:00:00": "Sep 04, 2024 12:00 PM",
            DST_GAP_TIMESTAMP: "Mar 10, 2024 02:30 AM",
        },
    ),
    "sunday is 0": (
        dates.day_of_week,
        {DST_GAP_TIMESTAMP: 0, "2024-03-04 08:12:00": 1, "2024-03-09 23:59:59": 6},
    ),
    "date keys": (dates.date_key, {"2024-12-31 23:59:59.999999": 20241231, None: None}),
    "quarter hours": (
        dates.time_key,
        {"2024-03-04 14:44:59": 1430, "2024-03-04 00:14:00": 0, DST_GAP_TIMESTAMP: 230},
    ),
    "weeks start on monday": (
        partial(dates.period_start, period="week"),
        {
            "2023-01-01 23:00:00": date(2022, 12, 26),
            "2023-01-02 00:00:00": date(2023, 1, 2),
        },
    ),
    "month ends are clamped": (
        partial(dates.months_before, months=6),
        {"2024-08-31 10:00:00": datetime(2024, 2, 29, 10)},
    ),
    "decades": (
        dates.decade,
        {"1999-12-31 00:00:00": 1990, "2000-01-01 00:00:00": 2000},
    ),
}


@pytest.mark.parametrize(("function", "expected"), CASES.values(), ids=CASES)
def test_calendar_function(spark, function, expected):
    assert evaluate(spark, function, expected, "timestamp_ntz") == expected


def test_timestamp_ntz_literal_preserves_wall_clock_time(spark):
    dst_gap_time = datetime.fromisoformat(DST_GAP_TIMESTAMP)
    assert (
        spark.range(1).select(dates.timestamp_ntz_literal(dst_gap_time)).first()[0]
        == dst_gap_time
    )


@pytest.mark.parametrize(
    "value", ["2024-01-01' OR 1=1", datetime(2024, 1, 1, tzinfo=timezone.utc)]
)
def test_timestamp_ntz_literal_rejects_strings_and_tz_aware_datetimes(value):
    with pytest.raises(TypeError):
        dates.timestamp_ntz_literal(value)
