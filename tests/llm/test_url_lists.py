"""Test capture verdicts against a chronological replay of the URL lists. All hosts are fictitious."""

from datetime import UTC, date, datetime, timedelta
from operator import itemgetter
from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import collect_dicts, with_extra_columns
from tests.rows import create_df
from tickengine.cli import main
from tickengine.llm.__main__ import build_parser
from tickengine.llm.url_lists import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from tickengine.operators.lookup import BROADCAST_BYTES_CONF
from tickengine.session import temporary_conf

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "id bigint, url string, fetched_at timestamp"


def make_date(day_offset: int) -> date:
    return date(2024, 1, 1) + timedelta(day_offset)


def make_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day_offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("l", "a.test", "block", make_date(n), None) for n in (0, 0, 1, 2)],
        *[
            ("l", "A.test/", "allow", make_date(5), make_date(7)),
            ("l", "a.test", "allow", make_date(9), None),
        ],
        *[
            ("l", "a.test", "block", make_date(12), None),
            ("l", "a.test", "remove", make_date(12), None),
        ],
        *[
            ("l", "a.test", "block", make_date(20), make_date(21)),
            ("l", "a.test", "BLOCK", make_date(20), None),
        ],
        *[
            (None, "a.test", "allow", make_date(1), make_date(3)),
            (None, "b.test", "block", make_date(4), make_date(4)),
        ],
        *[
            ("l", None, "block", make_date(0), None),
            ("l", "c.test", "maybe", make_date(0), None),
        ],
        *[
            ("l", "c.test", None, make_date(0), None),
            ("l", "c.test", "block", None, None),
        ],
    ]
    intervals_df = build_validity_intervals(create_df(spark, ENTRIES_SCHEMA, entries))
    assert_rows_equal(
        intervals_df.select("list_name", "rule", "action", "valid_from", "valid_to"),
        [
            ("l", "a.test", "block", make_date(0), make_date(5)),
            ("l", "a.test", "allow", make_date(5), make_date(7)),
            ("l", "a.test", "allow", make_date(9), make_date(12)),
            ("l", "a.test", "block", make_date(20), None),
            (None, "a.test", "allow", make_date(1), make_date(3)),
        ],
    )


def test_url_edge_cases_and_interval_boundaries(spark):
    entries = [
        ("l", "bad.test", "block", make_date(1), make_date(3)),
        ("l", "bad.test/Good", "allow", make_date(0), None),
        ("l", "[::1]", "block", make_date(0), None),
    ]
    microsecond = timedelta(microseconds=1)
    cases = [
        ("http://bad.test", make_timestamp(1) - microsecond, "unlisted"),
        ("http://bad.test", make_timestamp(1), "block"),
        ("http://bad.test", make_timestamp(1), "block"),
        ("http://bad.test", make_timestamp(3) - microsecond, "block"),
        ("http://bad.test", make_timestamp(3), "unlisted"),
        (
            " HTTPS://me:pw@WWW.Bad.Test.:8080/good?q=/Good#top",
            make_timestamp(2),
            "block",
        ),
        ("bad.test//Good/page", make_timestamp(2), "allow"),
        ("http://bad.test/Goodness", make_timestamp(2), "block"),
        ("http://notbad.test/bad.test?to=me@bad.test", make_timestamp(2), "unlisted"),
        ("http://[::1]:80/", make_timestamp(2), "block"),
        (
            "http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000,
            make_timestamp(2),
            "block",
        ),
        ("http://bad.test", None, "undated"),
        *[
            (url, make_timestamp(2), "no_host")
            for url in (None, "", "/path", "file:///etc")
        ],
    ]
    rows = [
        (capture_id, url, fetched_at)
        for capture_id, (url, fetched_at, _) in enumerate(cases)
    ]
    captures_df = with_extra_columns(
        create_df(spark, CAPTURES_SCHEMA, rows), "verdict", "rule", "visit", "action"
    )
    entries_df = create_df(spark, ENTRIES_SCHEMA, entries)
    classified_rows = collect_dicts(classify_captures(captures_df, entries_df), "id")
    assert [(row["verdict"], row["visit"]) for row in classified_rows] == [
        (c[2], "own") for c in cases
    ]
    unblocked_rows = [
        row
        for row in collect_dicts(captures_df, "id")
        if cases[row["id"]][2] != "block"
    ]
    assert collect_dicts(drop_blocked(captures_df, entries_df), "id") == unblocked_rows


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_verdicts_match_reference_replay(spark, broadcast_bytes):
    rng = Random(1)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/r"]
    urls = [host + path for host in hosts for path in paths]
    actions = ["allow", "block", "remove"]
    entries = [
        (
            rng.choice("km"),
            rng.choice(urls),
            rng.choice(actions),
            make_date(listed_day),
            make_date(expiry_day),
        )
        for listed_day in rng.choices(range(30), k=120)
        for expiry_day in [listed_day + rng.randrange(20)]
    ]
    captures = [
        (n, rng.choice(urls), make_timestamp(rng.uniform(-1, 45))) for n in range(400)
    ]

    def compute_reference_verdict(
        capture_id: int, url: str, fetched_at: datetime
    ) -> tuple:
        action_by_rule = {}
        for list_name, pattern, action, listed_on, expires_on in sorted(
            entries, key=itemgetter(3, 2, 4)
        ):
            if listed_on <= fetched_at.date():
                action_by_rule[list_name, pattern] = (
                    action if fetched_at.date() < expires_on else "remove"
                )
        host, _, path = url.partition("/")
        active_rules = [
            (pattern.count("."), pattern.count("/"), action, list_name, pattern)
            for (list_name, pattern), action in action_by_rule.items()
            if action != "remove" and host.endswith(pattern.partition("/")[0])
            if path.startswith(pattern.partition("/")[2])
        ]
        return (
            capture_id,
            len(active_rules),
            *max(active_rules, default=(0, 0, "unlisted", None, None))[2:],
        )

    with temporary_conf(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        entries_df = create_df(spark, ENTRIES_SCHEMA, entries)
        classified_df = classify_captures(
            create_df(spark, CAPTURES_SCHEMA, captures), entries_df
        )
        actual_df = classified_df.select(
            "id", "n_active", "verdict", "list_name", "rule"
        )
        assert_rows_equal(
            actual_df, [compute_reference_verdict(*capture) for capture in captures]
        )


def test_cli_classifies_captures_in_data_dir(spark, tmp_path):
    captures_df = create_df(
        spark, CAPTURES_SCHEMA, [(1, "http://a.test/p", make_timestamp(1))]
    )
    captures_df.write.parquet(f"{tmp_path}/captures.parquet")
    entries_df = create_df(
        spark, ENTRIES_SCHEMA, [("l", "a.test", "block", make_date(0), None)]
    )
    entries_df.write.parquet(f"{tmp_path}/url_lists.parquet")
    options = ["--data-dir", str(tmp_path), "--save-to", f"{tmp_path}/judged"]
    main(["capture_verdicts", *options], build_parser())
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/judged").select("id", "verdict"), [(1, "block")]
    )


def test_empty_tables(spark):
    empty_entries_df = create_df(spark, ENTRIES_SCHEMA, [])
    captures_df = create_df(
        spark, CAPTURES_SCHEMA, [(1, "http://a.test/p", make_timestamp(0))]
    )
    assert_rows_equal(
        classify_captures(captures_df, empty_entries_df).select("verdict", "kept"),
        [("unlisted", True)],
    )
    assert classify_captures(captures_df.limit(0), empty_entries_df).collect() == []
