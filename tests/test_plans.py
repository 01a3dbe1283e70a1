"""Physical-plan checks: pruning, pushdown, no pair loops, no Python in the hot path."""

from __future__ import annotations

import pytest

from lakelens.plans import cars, movies, orders, rides, weblogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_prunes_the_scan(spark, odd_dir):
    plan = _plan(cars.car_weight_units(spark, odd_dir))
    read_schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    for dropped in ("cylinders", "displacement", "miles_per_gallon"):
        assert dropped not in read_schema


@pytest.mark.parametrize(
    "job,column",
    [
        (cars.powerful_cars_filter, "horsepower"),
        (cars.cars_from_origin_sql, "origin"),
        (movies.genre_rating_threshold, "major_genre"),
    ],
)
def test_filters_reach_the_scan(spark, odd_dir, job, column):
    plan = _plan(job(spark, odd_dir))
    pushed = plan[plan.index("PushedFilters") :].split("]")[0]
    assert column in pushed


@pytest.mark.parametrize("job", [orders.order_parts_array_join, orders.order_parts_pairs_outer])
def test_membership_joins_never_loop_over_pairs(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        weblogs.access_log_table_job,
        weblogs.sliding_top_urls_job,
        rides.ride_event_table,
        rides.ride_driver_averages,
        movies.movie_release_date_clean,
        movies.release_dates_user_function,
    ],
)
def test_no_python_in_parsing_and_reports(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
