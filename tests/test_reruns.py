"""Results of a job stay readable after the same job has run again."""

import pytest

from aerolake import jobs
from tests.compare import normalized


@pytest.mark.parametrize("name", ["star_join", "city_hour_averages", "gold_wide", "full_rebuild"])
def test_first_result_outlives_a_second_run(spark, small_root, name):
    first = getattr(jobs, name)(spark, small_root)
    second = getattr(jobs, name)(spark, small_root)
    assert normalized(first.collect()) == normalized(second.collect())
