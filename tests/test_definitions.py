"""Tests that every deterministic job's output exactly matches its reference SQL definition."""

from functools import partial
from operator import attrgetter

import pytest

from tests.compare import assert_matches_sql
from tickengine.catalog import BATCH_JOBS, REPLAYS
from tickengine.definitions import load_job_sql, has_definition
from tickengine.operators.lookup import BROADCAST_BYTES_CONF
from tickengine.operators.running import SAMPLE_EVERY_CONF
from tickengine.session import temporary_conf

# Disable full-table broadcasts and force every group to be split into blocks.
LARGE_INPUT_CONF = {
    BROADCAST_BYTES_CONF: "0",
    SAMPLE_EVERY_CONF: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

by_name = attrgetter("__name__")


def check_definition(data_dir, spark, job):
    assert_matches_sql(job(spark, data_dir), load_job_sql(job), data_dir)


def check_no_rows(data_dir, spark, job):
    assert job(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    "job", [*filter(has_definition, REPLAYS + BATCH_JOBS)], ids=by_name
)
def test_matches_sql_on_captured_feed(for_its_job, sample_dir, job):
    for_its_job(partial(check_definition, sample_dir))


@pytest.mark.parametrize("job", [*filter(has_definition, BATCH_JOBS)], ids=by_name)
def test_matches_sql_on_edge_cases(for_its_job, odd_dir, job):
    for_its_job(partial(check_definition, odd_dir))


@pytest.mark.parametrize("job", [*filter(has_definition, BATCH_JOBS)], ids=by_name)
def test_matches_sql_on_edge_cases_with_large_input_plans(for_its_job, odd_dir, job):
    def check(spark, job):
        with temporary_conf(spark, LARGE_INPUT_CONF):
            check_definition(odd_dir, spark, job)

    for_its_job(check)


@pytest.mark.parametrize("job", REPLAYS + BATCH_JOBS, ids=by_name)
def test_returns_no_rows_for_empty_tables(for_its_job, empty_dir, job):
    for_its_job(partial(check_no_rows, empty_dir))
