"""Joins between a large, skewed table and a lookup table with only a few rows per key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickengine.sources.scratch import cached

BROADCAST_BYTES_CONF = "spark.tickengine.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_BYTES_PER_VALUE = 16

# A key is hot if it accounts for this fraction of the rows, so there are at most 2,000 hot keys.
_HOT_KEY_FRACTION = 0.0005


class SkewAwareLookup:
    """A lookup table joined on ``keys``. Its size is estimated once to choose a join strategy.

    A small table is broadcast. Otherwise, only the entries for the other side's hot keys are
    broadcast to avoid shuffling those rows, and the unskewed remainder uses a shuffle join. If the
    hot entries are also too large to broadcast, Spark's skew join splits the hot keys instead.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        broadcast_threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
        self._table = table
        self._keys = list(keys)
        size_bytes = _estimate_size_bytes(table)
        self._is_small = size_bytes <= int(broadcast_threshold)
        self.is_empty = size_bytes == 0

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table using ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self._is_small:
            return df.join(F.broadcast(self._table), self._keys, how)
        key_hash = f"xxhash64({', '.join(self._keys)})"
        (hot_hashes,) = (
            df.selectExpr(f"{key_hash} AS key")
            .freqItems(["key"], _HOT_KEY_FRACTION)
            .first()
        )
        is_hot = (
            f"{key_hash} IN ({', '.join(map(str, hot_hashes))})"
            if hot_hashes
            else "false"
        )
        hot_entries = self._table.filter(is_hot)
        if _estimate_size_bytes(hot_entries) > _DEFAULT_BROADCAST_BYTES:
            return df.join(self._table, self._keys, how)
        broadcast_joined = df.filter(is_hot).join(
            F.broadcast(hot_entries), self._keys, how
        )
        shuffle_joined = df.filter(f"NOT {is_hot}").join(self._table, self._keys, how)
        return broadcast_joined.unionByName(shuffle_joined)


@contextmanager
def cached_lookup(table: DataFrame, keys: Sequence[str]) -> Iterator[SkewAwareLookup]:
    """Yield a lookup with ``table`` cached, so size estimation and joins compute it only once."""
    with cached(table):
        yield SkewAwareLookup(table, keys)


def _estimate_size_bytes(table: DataFrame) -> int:
    size_exprs = [f"{_BYTES_PER_VALUE * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.endswith(">"):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    return table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
