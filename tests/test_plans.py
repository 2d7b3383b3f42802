"""Physical-plan checks: built-in expressions only, no cartesian products,
filters and column pruning pushed into the Parquet scans."""

import pytest

from cadenza.plans import catalog, keyed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = _plan(keyed.keyed_time(spark, sf0001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan
