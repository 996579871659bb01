"""Test folder topics and conversion to and from Kafka records. Broker names are placeholders."""

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import at, create_df
from tickengine.schemas import FRAME_COLUMNS, MESSAGE_COLUMNS
from tickengine.sources.topics import (
    FolderTopic,
    KafkaTopic,
    ReadOptions,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)

OUTGOING_SCHEMA = "msg_key string, msg_value string, msg_partition int, frame_id bigint"


def test_open_topic_resolves_kafka_and_folder_addresses():
    assert open_topic("kafka://one:9092,two:9092/bars") == KafkaTopic(
        "one:9092,two:9092", "bars"
    )
    assert open_topic("hdfs:///topics/bars") == FolderTopic("hdfs:///topics/bars")
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_folder_topic_record_ids_are_unique_and_increase_with_batch_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for batch_id, batch_size in [(0, 6), (1, 6), (1, 6), (2, 0), (12, 6)]:
        messages = [("A", f"{batch_id:02}", i % 2, i) for i in range(batch_size)]
        topic.publish(
            create_df(spark, OUTGOING_SCHEMA, messages).repartition(3), batch_id
        )
    ids, values = zip(
        *collect_rows(topic.read(spark), "record_id", "msg_value"), strict=True
    )
    assert len(set(ids)) == 18
    assert list(values) == sorted(values)
    partition_dirs = {path.name for path in tmp_path.glob("batch=0/partition=*")}
    assert partition_dirs == {"partition=0", "partition=1"}


def test_reading_missing_folder_topic_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no topic"):
        FolderTopic(f"{tmp_path}/misspelt").read(spark)


def test_folder_topic_allows_only_one_writer(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.claim(spark, "first")
    topic.claim(spark, "first")
    with pytest.raises(ValueError, match="another job"):
        topic.claim(spark, "second")


def test_read_options_map_to_kafka_source_options():
    options = ReadOptions(
        "progress", start="latest", max_per_batch=2000, tolerate_data_loss=True
    )
    assert KafkaTopic("one:9092", "ticks").source_options(options) == {
        "kafka.bootstrap.servers": "one:9092",
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 2000,
        "failOnDataLoss": False,
    }


def test_kafka_records_convert_to_folder_topic_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = create_df(spark, schema, [(b"A", b"{}", 3, 2, at(1))])
    record_id = 2 * 65536 + 3
    for columns, row in [
        (MESSAGE_COLUMNS, (record_id, 3, at(1), b"A", b"{}")),
        (FRAME_COLUMNS, (record_id, at(1), "{}")),
    ]:
        assert dict(from_kafka_records(records, columns).dtypes) == columns
        assert_rows_equal(from_kafka_records(records, columns), [row])


def test_outgoing_kafka_records_include_partition_and_batch_id(spark):
    (record,) = to_kafka_records(
        create_df(spark, OUTGOING_SCHEMA, [("A", "{}", 4, 17)]), 9
    ).collect()
    assert (record.key, record.value, record.partition) == ("A", "{}", 4)
    assert dict(record.headers) == {"batch": b"9"}
