"""Tests for the command-line interface."""

import json

import pytest

from tests.compare import assert_rows_equal
from tests.rows import at, bar, message, trade
from tickengine.catalog import BATCH_JOBS, REPLAYS, STREAM_JOBS
from tickengine.cli import main
from tickengine.streaming.bars.averaging import read_final_averages


def test_run_forwards_options_and_saves_result(spark, tables, tmp_path):
    data_dir = tables(ticks=[trade(1, size=2), trade(59, size=3), trade(60, size=4)])
    result_path = str(tmp_path / "result")
    command = [
        "run",
        "second_bars",
        "--data-dir",
        data_dir,
        "--bar-seconds",
        "60",
        "--save-to",
        result_path,
    ]
    with pytest.raises(SystemExit, match="2"):
        main(command)
    main([*command, "--output-dir", str(tmp_path)])
    bars = spark.read.parquet(result_path).select(
        "start_time", "end_time", "size_per_sec"
    )
    assert_rows_equal(bars, [(at(0), at(60), 5), (at(60), at(120), 4)])


def test_stream_applies_settings_and_prints_counts(spark, tables, tmp_path, capsys):
    data_dir = tables(
        bar_messages=[message(bar(0, 7.0), 1), message(bar(1), 40), message("{}")]
    )
    main(
        [
            *(
                "stream",
                "moving_averages",
                "--source",
                f"{data_dir}/bar_messages.parquet",
            ),
            *("--sink", f"{tmp_path}/sink", "--checkpoint", f"{tmp_path}/checkpoint"),
            *("--until", "end_of_input", "--horizons", "1", "2", "--final-only"),
        ]
    )
    counts = json.loads(capsys.readouterr().out)
    assert counts == {"bars_accepted": 1, "bars_late": 1, "bars_unreadable": 1}
    averages = read_final_averages(spark, f"{tmp_path}/sink")
    assert_rows_equal(
        averages.select("ma_type", "start_time", "sma_value"),
        [
            ("1_MA_data", at(0), 7.0),
            ("2_MA_data", at(-1), 7.0),
            ("2_MA_data", at(0), 7.0),
        ],
    )


def test_help_lists_every_job(capsys):
    for command, jobs in [("run", BATCH_JOBS + REPLAYS), ("stream", STREAM_JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        help_text = capsys.readouterr().out
        assert all(job.__name__.removesuffix("_job") in help_text for job in jobs)


def test_rejects_missing_required_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["stream", "ingest", "--source", "a", "--sink", "b", "--checkpoint", "c"])
    assert "--subscriptions" in capsys.readouterr().err
