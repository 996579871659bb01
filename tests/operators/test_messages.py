"""Test JSON message decoding and encoding. The corrupted messages are synthetic test data."""

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import as_json, at, make_average, bar, frame, message, trade
from tickengine.operators.messages import (
    decode_averages,
    decode_bars,
    decode_frames,
    decode_ticks,
    encode_bars,
)
from tickengine.schemas import BAR_FIELDS
from tickengine.sources.tables import read_table


def test_invalid_messages_report_first_validation_failure(spark, tables):
    valid_json = as_json(trade(0))
    cases = [
        (None, "empty"),
        ("", "empty"),
        (" ", "not_object"),
        ("null", "not_object"),
        (valid_json[:-1], "not_object"),
        (f"[{valid_json}]", "not_object"),
        (f"{valid_json} trailing", "not_object"),
        (f"{valid_json},{valid_json}", "not_object"),
        (f'{valid_json}],"x":[1', "not_object"),
        (f"{valid_json},{{}}]}} and so on", "not_object"),
        (valid_json.replace('"', "'"), "not_object"),
        (b'{"symbol": "\xff"}', "not_object"),
        ("{}", "no_symbol"),
        (valid_json.replace("symbol", "Symbol"), "no_symbol"),
        (trade(0, symbol=["A"]), "no_symbol"),
        (trade(0, time=None), "no_time"),
        (trade(0, time=1741568400000), "bad_time"),
        (f" \n{valid_json} ", None),
    ]
    data_dir = tables(tick_messages=[message(payload) for payload, _ in cases])
    decoded_df = decode_ticks(read_table(spark, data_dir, "tick_messages"))
    assert [fault for _, fault in collect_rows(decoded_df, "record_id", "fault")] == [
        f for _, f in cases
    ]


def test_type_mismatch_does_not_affect_other_fields(spark, tables):
    ticks = [
        trade(0, price="12.5", size=2, serial=7),
        trade(0, price=12, size=1.5, serial={"a": 1}),
        trade(0, price=[1], size=2**31, serial="{text"),
    ]
    data_dir = tables(tick_messages=map(message, ticks))
    decoded_df = decode_ticks(read_table(spark, data_dir, "tick_messages"))
    assert_rows_equal(
        decoded_df.select("price", "size", "serial", "tick_time"),
        [
            (None, 2, "7", at(0)),
            (12.0, None, None, at(0)),
            (None, None, "{text", at(0)),
        ],
    )


def test_legacy_average_schema_decodes_to_same_columns(spark, tables):
    legacy_row = {
        **make_average(5, sma_value=None, window_data_count=None),
        "sma_5": 3.5,
        "5_data_count": 4,
    }
    mixed_row = {**make_average(5, value=1.5, bars=2), "sma_5": 9.0}
    data_dir = tables(ma_messages=[message(legacy_row), message(mixed_row)])
    decoded_df = decode_averages(read_table(spark, data_dir, "ma_messages"))
    assert_rows_equal(
        decoded_df.select("sma_value", "window_data_count"), [(3.5, 4), (1.5, 2)]
    )


def test_only_valid_data_events_decode_to_trades(spark, tables):
    frames = {
        "malformed": frame('{"event": "data"'),
        "control": frame(trade(0), event="DATA"),
        "no_data": frame('{"event": "data", "data": [{"symbol": "A"}]}'),
        "bad_trade": frame('{"event": "data", "data": {}}'),
        None: frame(trade(0)),
    }
    decoded_df = decode_frames(
        read_table(spark, tables(feed_frames=frames.values()), "feed_frames")
    )
    assert [
        fault for _, fault in collect_rows(decoded_df, "frame_id", "fault")
    ] == list(frames)


def test_bars_encode_decode_round_trip(spark, tables):
    rows = [
        bar(0, 0.1 + 0.2, 2**40, symbol='"Ａ\\\n'),
        bar(1, last_data_time=at(1.000001), size=0),
    ]
    bars_df = read_table(spark, tables(stored_bars=rows), "stored_bars")
    columns = [name for name in BAR_FIELDS if name != "emitted_at"]
    messages_df = encode_bars(bars_df).select("msg_value")
    assert collect_rows(decode_bars(messages_df), *columns) == collect_rows(
        bars_df, *columns
    )


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir, capsys):
    decoded_df = decode_ticks(read_table(spark, odd_dir, "tick_messages"))
    decoded_df.filter("fault IS NULL AND price > 0 AND size > 0").explain()
    assert capsys.readouterr().out.count("from_json(") == 1
