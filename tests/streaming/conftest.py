"""Fixture for a folder topic that tests append to one file at a time."""

import time
from dataclasses import replace
from pathlib import Path

import pytest

from tests.rows import write_rows
from tickengine.streaming.settings import StreamSettings


class LiveTopic:
    def __init__(self, folder: Path):
        self._folder = folder
        self._next_id = 1
        (folder / "topic").mkdir()

    def deliver(self, *rows: dict, table: str = "tick_messages") -> None:
        write_rows(
            self._folder / "topic" / f"{self._next_id}.parquet",
            table,
            rows,
            self._next_id,
        )
        self._next_id += len(rows)
        # Avoid ties: Spark orders files by modification time, at millisecond resolution.
        time.sleep(0.01)

    def reader(self, name: str = "job", **overrides) -> StreamSettings:
        """Return settings for a job that stops once caught up and keeps its state in RocksDB."""
        job_dir = self._folder / name
        settings = StreamSettings(
            f"{self._folder}/topic",
            f"{job_dir}/sink",
            f"{job_dir}/checkpoint",
            until="caught_up",
            retries=0,
        )
        return replace(settings, **overrides)


@pytest.fixture
def topic(tmp_path: Path) -> LiveTopic:
    return LiveTopic(tmp_path)
