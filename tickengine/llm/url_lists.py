"""Classify captured URLs against blocklists and allowlists as of the capture date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns, quoted
from tickengine.functions.market_time import DAY
from tickengine.llm.batches import (
    get_columns,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from tickengine.operators.lookup import SkewAwareLookup, cached_lookup
from tickengine.sources.scratch import materialize

# Matches an optional scheme and userinfo, then the host, an optional port and the path.
_URL_PATTERN = r"^\s*+(?:[A-Za-z][\w+.-]*+://|//)?+(?:[^/?#]*@)?+(\[[^\]/]*\]|[^/?#:\s]*+)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals of the ``action`` per ``list_name`` and ``rule``.

    ``entries`` has ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or ``remove``) and
    the dates ``listed_on`` and ``expires_on``. A pattern is a host with an optional path. An entry
    is valid until it expires or is superseded by the list's next entry for that pattern. A null
    ``valid_to`` means open-ended. Adjacent intervals with the same action are merged.

    Entries without a host, a listing date or a known action are ignored. Ties on list, pattern and
    day are resolved by action (``remove``, then ``block``, then ``allow``), then by latest expiry.
    """
    url_parts = _place(sanitize_utf8("pattern"))
    valid_df = entries.select(
        "list_name",
        _build_rule_key(url_parts["labels"], url_parts["segments"]).alias("rule"),
        F.size(url_parts["labels"]).alias("labels"),
        F.size(url_parts["segments"]).alias("segments"),
        *alias_columns(
            action="lower(action)", day="date(listed_on)", expiry="date(expires_on)"
        ),
    ).filter(
        "labels > 0 AND day IS NOT NULL AND action IN ('block', 'allow', 'remove')"
    )

    # Deduplicate to one row per list, rule and day.
    keys = ["list_name", "rule", "labels", "segments"]
    daily_df = valid_df.groupBy(*keys, "day").agg(
        *alias_columns(entry="max(struct(action, expiry IS NULL AS endless, expiry))")
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    intervals_df = with_columns(
        daily_df,
        action="entry.action",
        until=f"least(lead(day) {window}, entry.expiry)",
    )
    intervals_df = intervals_df.filter(
        "action <> 'remove' AND (until IS NULL OR day < until)"
    )
    extends_previous = (
        f"lag(until) {window} <=> day AND lag(action) {window} <=> action"
    )
    runs_df = with_columns(
        with_columns(intervals_df, continues=extends_previous),
        run=f"count_if(NOT continues) {window}",
    )
    grouped = runs_df.groupBy(*keys, "action", "run")
    return grouped.agg(
        *alias_columns(valid_from="min(day)", valid_to="max_by(until, day)")
    ).drop("run")


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add a ``verdict`` to each capture based on the list entries active on its UTC date.

    A pattern matches its host, subdomains and everything under its path, on segment boundaries.
    Scheme, userinfo, port, query, fragment and host case are ignored. The ``n_active`` matching
    entries are ranked by longest host, then longest path, then ``block`` over ``allow``, then list
    name descending. The top entry determines the verdict and is reported in ``list_name``,
    ``rule``, ``valid_from`` and ``valid_to``.

    The verdict is ``block``, ``allow`` or ``unlisted``; ``no_host`` for a null, empty or hostless
    URL; or ``undated`` for a null timestamp. ``kept`` is true unless the capture is blocked. Every
    row is classified, and duplicate rows give identical results. With no entries, all valid
    captures are unlisted, and empty input gives empty output. Input columns with the same names as
    the added columns are overwritten.
    """
    joined_df, fields = _join_verdicts(captures, entries, url_col, fetched_at_col)
    temp_cols = [name for name in joined_df.columns if name not in captures.columns]
    return with_struct_fields(joined_df, fields).drop(*temp_cols)


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Return the rows that ``classify_captures`` marks as ``kept``, unchanged."""
    joined_df, fields = _join_verdicts(captures, entries, url_col, fetched_at_col)
    return joined_df.filter(fields["kept"]).select(*get_columns(captures))


def _join_verdicts(
    captures: DataFrame, entries: DataFrame, url_col: str, fetched_at_col: str
) -> tuple[DataFrame, Column]:
    """Return ``captures`` with temporary columns, and a verdict struct expression over them.

    URLs are truncated to the maximum host and path depth of any pattern. Captures of a hot host
    therefore deduplicate to a few visits, one per truncated URL and day, before any join.
    """
    intervals_df = materialize(build_validity_intervals(entries), "intervals")
    max_depth_exprs = "coalesce(max(labels), 1)", "coalesce(max(segments), 0)"
    max_labels, max_segments = intervals_df.selectExpr(*max_depth_exprs).first()
    url_parts = _place(sanitize_utf8(url_col))
    visit_col = temp_column_name("visit")
    match_col = temp_column_name("ruling")
    epoch_seconds = F.unix_seconds(F.col(quoted(fetched_at_col)).cast("timestamp"))
    keyed_df = captures.withColumn(
        visit_col,
        F.struct(
            F.slice(url_parts["labels"], 1, max_labels).alias("labels"),
            F.slice(url_parts["segments"], 1, max_segments).alias("segments"),
            F.date_from_unix_date(F.floor(epoch_seconds / DAY)).alias("day"),
        ),
    )
    matches_df = _resolve_matching_rules(
        keyed_df.select(F.col(visit_col).alias("visit")).distinct(), intervals_df
    )
    joined_df = SkewAwareLookup(
        materialize(matches_df.toDF(visit_col, match_col), "rulings"), [visit_col]
    ).join(keyed_df)

    best_match = F.col(match_col)
    verdict = (
        F.when(F.size(F.col(visit_col)["labels"]) == 0, "no_host")
        .when(F.col(visit_col)["day"].isNull(), "undated")
        .otherwise(F.coalesce(best_match["action"], F.lit("unlisted")))
    )
    return joined_df, F.struct(
        verdict.alias("verdict"),
        (verdict != "block").alias("kept"),
        F.coalesce(best_match["n_active"], F.lit(0)).alias("n_active"),
        *(
            best_match[name].alias(name)
            for name in ("list_name", "rule", "valid_from", "valid_to")
        ),
    )


def _resolve_matching_rules(visits_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return the highest-priority matching rule and the active entry count for each visit."""
    hosts_expr = "explode(transform(visit.labels, (label, i) -> slice(visit.labels, 1, i + 1))) AS host"
    depths_expr = "explode(sequence(0, size(visit.segments))) AS depth"
    rule_key = _build_rule_key(F.col("host"), F.expr("slice(visit.segments, 1, depth)"))
    prefixes_df = visits_df.selectExpr("visit", hosts_expr).selectExpr("*", depths_expr)
    candidates_df = prefixes_df.select("visit", "visit.day", rule_key.alias("rule"))
    with cached_lookup(intervals_df.select("rule").distinct(), ["rule"]) as rule_lookup:
        probes_df = materialize(rule_lookup.join(candidates_df, "left_semi"), "probes")

    active_rules_df = materialize(
        _join_as_of(probes_df.select("rule", "day").distinct(), intervals_df),
        "standing",
    )
    matches_df = SkewAwareLookup(active_rules_df, ["rule", "day"]).join(
        probes_df, "inner"
    )
    return matches_df.groupBy("visit").agg(
        F.max("entry").withField("n_active", F.sum("n_active"))
    )


def _join_as_of(rule_days_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Return the highest-priority active ``entry`` and ``n_active`` per ``rule`` and ``day``.

    Both join sides have at most one row per rule, list and day, even when the rule is a hot key.
    """
    active_df = rule_days_df.join(intervals_df, "rule").filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    entry_expr = (
        "max(struct(labels, segments, action, list_name, rule, valid_from, valid_to))"
    )
    return active_df.groupBy("rule", "day").agg(
        *alias_columns(entry=entry_expr, n_active="count(*)")
    )


def _place(url: Column) -> dict[str, Column]:
    """Parse a URL into host labels (top-level domain first) and path segments."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "labels": F.reverse(F.array_remove(F.split(F.lower(host), r"\."), "")),
        "segments": F.array_remove(F.split(path, "/"), ""),
    }


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", F.reverse(labels)), segments)
