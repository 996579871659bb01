"""Tests that a stream's final output is unaffected by input order or crash recovery."""

import shutil
from dataclasses import replace
from operator import attrgetter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tickengine.catalog import REPLAYS
from tickengine.definitions import load_job_sql, has_definition
from tickengine.schemas import TABLE_SCHEMAS
from tickengine.session import temporary_conf
from tickengine.streaming.jobs import JobChain, StreamJob
from tickengine.streaming.replay import BYTES_PER_TASK_CONF

ONE_FILE_PER_BATCH = {BYTES_PER_TASK_CONF: "1"}
WATERMARKED_JOBS = {
    "approx_feed_latency",
    "stream_bar_average_join",
    "stream_closed_bars",
    "stream_crossover_alerts",
    "stream_dedupe_trades",
    "stream_moving_averages",
    "stream_stale_symbol_alerts",
    "stream_ticks_to_averages",
    "stream_trading_bursts",
    "stream_unrounded_averages",
}
by_name = attrgetter("__name__")


def split_into_files(data_dir: str, output_dir: Path, split_table) -> str:
    for name in TABLE_SCHEMAS:
        (output_dir / f"{name}.parquet").mkdir()
        for index, part in enumerate(
            split_table(pq.read_table(f"{data_dir}/{name}.parquet"))
        ):
            pq.write_table(
                part, output_dir / f"{name}.parquet" / f"part-{index}.parquet"
            )
    return str(output_dir)


@pytest.fixture(scope="module")
def shuffled_slices(odd_dir, tmp_path_factory) -> str:
    def split_randomly(table: pa.Table) -> list[pa.Table]:
        indices = Random(1).sample(range(len(table)), len(table))
        return [
            table.take(pa.array(indices[offset::3], pa.int64())) for offset in range(3)
        ]

    return split_into_files(odd_dir, tmp_path_factory.mktemp("slices"), split_randomly)


@pytest.fixture(scope="module")
def partition_files(sample_dir, tmp_path_factory) -> str:
    """Write two partitions of two files each, in arrival order within but not across files."""

    def split_round_robin(table: pa.Table) -> list[pa.Table]:
        table, midpoint = table.sort_by(table.column_names[0]), len(table) // 4 * 2
        halves = [(0, midpoint), (midpoint, len(table))]
        return [
            table[start + offset : end : 2]
            for offset in range(2)
            for start, end in halves
        ]

    return split_into_files(
        sample_dir, tmp_path_factory.mktemp("partitions"), split_round_robin
    )


def delete_last_commits(checkpoint_dir: str) -> None:
    """Delete each query's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(checkpoint_dir).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def crash_midway(monkeypatch):
    """Patch every job to process all but its last source file, then crash and restart."""
    original_run = JobChain.run

    def with_settings(chain: JobChain, **changes) -> JobChain:
        return JobChain(
            *(
                [
                    replace(job, settings=replace(job.settings, retries=0, **changes))
                    for job in jobs
                ]
                for jobs in chain.stages
            )
        )

    def run_with_crash(chain: JobChain):
        last_file = max(Path(chain.stages[0][0].settings.source).glob("part-*"))
        hidden_file = last_file.rename(last_file.with_name(f"_{last_file.name}"))
        original_run(with_settings(chain, until="caught_up"))
        for jobs in chain.stages:
            for job in jobs:
                delete_last_commits(job.settings.checkpoint)
        hidden_file.rename(last_file)
        return original_run(with_settings(chain))

    monkeypatch.setattr(JobChain, "run", run_with_crash)
    monkeypatch.setattr(StreamJob, "run", lambda job: run_with_crash(JobChain([job])))


@pytest.mark.parametrize("job", [*filter(has_definition, REPLAYS)], ids=by_name)
def test_recovery_with_shuffled_input(
    for_its_job, shuffled_slices, crash_midway, tmp_path, job
):
    def check(spark, job):
        job_data_dir = shutil.copytree(shuffled_slices, f"{tmp_path}/{by_name(job)}")
        with temporary_conf(spark, ONE_FILE_PER_BATCH):
            assert_matches_sql(
                job(spark, job_data_dir), load_job_sql(job), shuffled_slices
            )

    for_its_job(check)


@pytest.mark.parametrize(
    "job", [j for j in REPLAYS if by_name(j) in WATERMARKED_JOBS], ids=by_name
)
def test_reading_partitions_sequentially_preserves_results(
    for_its_job, partition_files, job
):
    def check(spark, job):
        with temporary_conf(spark, ONE_FILE_PER_BATCH):
            result = job(spark, partition_files)
        if has_definition(job):
            assert_matches_sql(result, load_job_sql(job), partition_files)
        else:
            trade_filter = (
                "type <> 'heartbeat' AND regexp_full_match(time, '[0-9]{16}')"
            )
            expected_sql = f"SELECT count(*) AS ticks FROM ticks WHERE {trade_filter}"
            actual = result.selectExpr("sum(tick_count) AS ticks")
            assert_matches_sql(actual, expected_sql, partition_files)

    for_its_job(check)
