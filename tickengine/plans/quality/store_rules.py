"""Data quality rules and validation jobs for stored bars and averages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import all_not_null, with_columns, alias_columns
from tickengine.functions.market_time import MICROS_PER_SECOND, micros_between
from tickengine.functions.prices import percent_change
from tickengine.operators.averages import AVERAGE_KEY, HORIZONS, SMA_VALUE, ma_type
from tickengine.operators.bars import BAR_KEY, REAL_OR_FILLED
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.tables import read_table, write_table

# Half a cent, plus a margin for floating-point error.
_ROUNDING_TOLERANCE = 0.006
_DURATION_MICROS = micros_between("start_time", "end_time")

_HAS_REQUIRED_BAR_FIELDS = all_not_null(
    *BAR_KEY,
    "end_time",
    "real_data_count",
    "real_or_filled",
    "vwap_price_per_sec",
    "size_per_sec",
)
_EXPECTED_PRICE_CHANGE = percent_change("vwap_price_per_sec", "yesterday_price")

# The violation condition of each bar rule. Only missing_value is triggered by null inputs.
BAR_RULES = {
    "missing_value": f"NOT {_HAS_REQUIRED_BAR_FIELDS}",
    "bad_span": f"{_DURATION_MICROS} <> {MICROS_PER_SECOND}",
    "tick_outside": f"{all_not_null('start_time', 'end_time')} "
    "AND (last_data_time < start_time OR last_data_time >= end_time)",
    "bad_flag": f"real_data_count IS NOT NULL AND real_or_filled <> {REAL_OR_FILLED}",
    "bad_size": "size_per_sec < 0",
    "bad_price": "size_per_sec > 0 AND vwap_price_per_sec <= 0",
    "bad_change": f"{all_not_null('vwap_price_per_sec', 'yesterday_price')} "
    f"AND abs(price_change_percentage - {_EXPECTED_PRICE_CHANGE}) > {_ROUNDING_TOLERANCE}",
}

_HAS_REQUIRED_AVERAGE_FIELDS = all_not_null(
    *AVERAGE_KEY, "end_time", "sum_of_vwap", "count_of_vwap"
)
_HORIZON_SECONDS_EXPR = (
    "CASE ma_type "
    + " ".join(f"WHEN '{ma_type(n)}' THEN {n}" for n in HORIZONS)
    + " END"
)

# The violation condition of each average rule, with the same null handling.
AVERAGE_RULES = {
    "missing_value": f"NOT {_HAS_REQUIRED_AVERAGE_FIELDS}",
    "unknown_horizon": f"ma_type IS NOT NULL AND {_HORIZON_SECONDS_EXPR} IS NULL",
    "bad_span": f"{_DURATION_MICROS} <> {_HORIZON_SECONDS_EXPR} * {MICROS_PER_SECOND}",
    "bar_outside": "first_in_window < start_time OR last_in_window >= end_time "
    "OR first_in_window > last_in_window",
    "bad_count": "least(real_data_count, filled_data_count, count_of_vwap) < 0 "
    "OR greatest(count_of_vwap, real_data_count + filled_data_count) > data_count",
    "bad_value": f"abs(sma_5 - {SMA_VALUE}) > {_ROUNDING_TOLERANCE}",
}


def validate_stored_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every stored bar against the bar rules and return one row per violation.

    Valid bars are written to ``verdict=sound`` and violations to ``verdict=violation``.
    """
    bars = read_table(spark, data_dir, "stored_bars")
    return _validate(
        bars,
        "bar_id",
        BAR_KEY,
        BAR_RULES,
        f"{resolve_output_folder(spark, output_dir)}/bars",
    )


def validate_stored_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every stored average against the average rules, like ``validate_stored_bars``."""
    averages = read_table(spark, data_dir, "stored_averages")
    path = f"{resolve_output_folder(spark, output_dir)}/averages"
    return _validate(averages, "average_id", AVERAGE_KEY, AVERAGE_RULES, path)


def _validate(
    df: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    rules: Mapping[str, str],
    path: str,
) -> DataFrame:
    """Apply ``rules``, write the rows partitioned by verdict and return the violations.

    A row also violates 'repeated_key' if another row has the same key and a higher id.
    """
    grouped_by_key = df.filter(all_not_null(*key_columns)).groupBy(*key_columns)
    last_ids = grouped_by_key.agg(
        *alias_columns(last_id=f"max({id_column})", copies="count(*)")
    )
    duplicate_lookup = SkewAwareLookup(
        materialize(last_ids.filter("copies > 1").drop("copies"), "repeated"),
        key_columns,
    )
    all_rules = {**rules, "repeated_key": f"{id_column} < last_id"}
    violation_arrays = ", ".join(
        f"IF({condition}, array('{rule}'), array())"
        for rule, condition in all_rules.items()
    )
    rule_results = duplicate_lookup.join(df).selectExpr(
        *df.columns, f"explode_outer(concat({violation_arrays})) rule"
    )
    labeled_results = with_columns(
        rule_results, verdict="IF(rule IS NULL, 'sound', 'violation')"
    )
    written_results = write_table(labeled_results, path, split_by=["verdict"])
    return written_results.filter("verdict = 'violation'").select(
        id_column, "rule", *key_columns
    )
