from random import Random

import pytest

from tests.builders import create_df, collect_rows
from tripmill.operators.periods import MAX_SHORT_HISTORY_PERIODS, with_covering_counts


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "period_count", [MAX_SHORT_HISTORY_PERIODS // 2, MAX_SHORT_HISTORY_PERIODS * 6]
)
def test_covering_counts_match_brute_force(spark, period_count):
    rng = Random(period_count)
    subjects = [1, 1, 1, 2, 3, None]
    holders = [1, 2, None]
    times = range(30)
    events = [
        (event_id, rng.choice([*subjects, 4]), rng.choice(holders), rng.choice(times))
        for event_id in range(300)
    ]
    periods = [
        (
            rng.choice(subjects),
            rng.choice(holders),
            rng.choice(times),
            rng.choice([*times, None, None]),
        )
        for _ in range(period_count)
    ]

    def compute_expected_counts(event_id, subject, holder, time):
        active_holders = [
            period_holder
            for period_subject, period_holder, start, end in periods
            if subject is not None
            and period_subject == subject
            and start <= time
            and (end is None or time < end)
        ]
        return (
            event_id,
            len(active_holders),
            0 if holder is None else active_holders.count(holder),
        )

    counts_df = with_covering_counts(
        create_df(spark, "event_id int, subject int, holder int, time int", events),
        create_df(spark, "subject int, holder int, start int, end int", periods),
    )
    assert collect_rows(counts_df, "event_id", "covering", "own") == [
        compute_expected_counts(*event) for event in events
    ]
