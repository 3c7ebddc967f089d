"""Check that results are unchanged when Spark recomputes lost shuffle output.

Chunk boundaries are computed from a sample. If recomputed tasks used different boundaries than
the surviving tasks, rows would be dropped or duplicated.
"""

import pytest

from roadpulse.plans.catalog import discover_queries
from tests.comparing import assert_same_rows


def simulate_executor_loss(spark, first_shuffle_id):
    """Unregister every other map task's output to simulate losing one of two executors."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    n_lost = 0
    for shuffle_id in range(first_shuffle_id, spark._jsc.sc().newShuffleId()):
        shuffle_status = tracker.shuffleStatuses().get(shuffle_id)
        map_statuses = (
            list(shuffle_status.get().mapStatuses())
            if shuffle_status.isDefined()
            else []
        )
        for index in range(0, len(map_statuses), 2):
            if map_statuses[index] is not None:
                shuffle_status.get().removeMapOutput(
                    index, map_statuses[index].location()
                )
                n_lost += 1
    tracker.incrementEpoch()
    return n_lost


@pytest.mark.parametrize(
    "name", ["stuck_sensors", "series_rank", "smoothed_series_speed"]
)
def test_chunked_keys_give_same_results_after_recomputation(
    spark, in_pieces, awkward_dir, name
):
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    result_rdd = discover_queries()[name](spark, awkward_dir).rdd
    expected = result_rdd.collect()
    assert expected
    assert simulate_executor_loss(spark, first_shuffle_id) > 0
    assert_same_rows(result_rdd.collect(), expected)
