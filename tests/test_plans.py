"""Physical plan shape: no Python evaluation in the hot paths, broadcast
lookups, pruned scans, no pair building."""

from __future__ import annotations

import pytest

from skiff.plans import clicks, flights, moderation, prices

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_the_airport_list(spark, sf0001):
    plan = _plan(flights.flight_delay_report(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("job", [moderation.clean_message_lines, moderation.clean_messages_confirmed,
                                 moderation.clean_messages_normalized], ids=lambda j: j.__name__)
def test_moderation_needs_no_shuffle(spark, sf0001, job):
    assert "Exchange" not in _plan(job(spark, sf0001))


@pytest.mark.parametrize("job", [flights.connecting_flights, flights.connecting_flights_by_day],
                         ids=lambda j: j.__name__)
def test_connections_are_counted_not_built(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_daily_averages_sort_one_row_per_symbol_day(spark, sf0001):
    plan = _plan(prices.daily_moving_averages(spark, sf0001))
    window_input = plan.split("Window")[-1]
    assert "HashAggregate" in window_input


@pytest.mark.parametrize("job", [flights.flight_delay_report, clicks.distinct_senders_per_day, prices.window_close_sum],
                         ids=lambda j: j.__name__)
def test_lines_are_split_once(spark, sf0001, job):
    assert job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_validation_shuffles_no_line_text(spark, sf0001):
    plan = flights.flight_file_validation(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [row for row in plan.splitlines() if "Aggregate [" in row]
    assert "line_hash" in grouped[-1] and " line#" not in grouped[-1]
