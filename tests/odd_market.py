"""Generate a small market dataset with frequent edge cases and data quality issues.

All data is synthetic, including the deliberately corrupted messages. Timestamps are coarse-grained,
so ties and exact boundary values are common. The data is skewed, with a third of the rows on one
symbol, and the last of the three sessions spans midnight.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from random import Random

from tests.rows import (
    MIDNIGHT,
    TODAY,
    as_json,
    at,
    make_average,
    bar,
    frame,
    heartbeat,
    message,
    trade,
)

# The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = [
    "0050",
    "0050",
    "0050",
    "50",
    "0050 ",
    "b",
    "MUCH_TOO_LONG",
    "Ａ",
    "\U0001f4c8",
]
SECONDS = [
    *range(-86_400, -86_400 + 75),
    *range(MIDNIGHT - 900, MIDNIGHT - 825),
    *range(MIDNIGHT - 60, MIDNIGHT + 60),
]

# Seconds from event time to arrival. Most rows arrive promptly, but some are very early or late.
_DELAYS = [0.25] * 12 + [2, 14, 29.5, 30, 30.000001, 45, 400, -0.5, -120]
_BROKEN_JSON = [
    "",
    " ",
    "{}",
    "null",
    "[]",
    '[{"symbol": "b"}]',
    "junk",
    '{"symbol": "b"} x',
    "7",
]
_MISTYPED = [
    "12.5",
    "",
    1.5,
    2**31,
    2**63,
    True,
    [1],
    {"a": 1},
    "2025-03-10 09:00:00",
    "{text",
]
_BAD_TIMES = ["", "soon", "1741568400000", "1741568400000000000", " 741568400000000"]


def generate_edge_case_market(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    generator = _MarketDataGenerator(seed)
    ticks = [
        {"tick_id": 7 * i, **row} for i, row in enumerate(generator.archived_ticks())
    ]
    return {
        "subscriptions": [
            {"symbol": symbol, "msg_partition": i % 3}
            for i, symbol in enumerate(["0050", "50", "b", "Ａ", "silent"])
        ],
        "reference_prices": list(generator.closes()),
        "feed_frames": sorted(generator.frames(), key=itemgetter("received_at")),
        "tick_messages": generator.topic(generator.ticks()),
        "ticks": generator.shuffled(ticks + generator.sample(ticks, 40)),
        "bar_messages": generator.topic(generator.bars()),
        "ma_messages": generator.topic(generator.averages()),
        "stored_bars": generator.shuffled([row for _, row in generator.bars()]),
        "stored_averages": generator.shuffled([row for _, row in generator.averages()]),
        "recorded_bars": generator.shuffled([row for _, row in generator.bars()]),
    }


class _MarketDataGenerator(Random):
    """Random market data generator. Yields ticks, bars and averages as (event time in seconds, row)."""

    def shuffled(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows, len(rows))

    def closes(self) -> Iterator[dict]:
        for symbol in SYMBOLS[1:-1]:
            for day in range(-22, 2):
                close = self.choice(
                    [None, 0.0, 96.0, 97.0, 100.0, 100.0 + day / 8, 103.0, 104.0]
                )
                yield {
                    "symbol": symbol,
                    "trade_date": TODAY + timedelta(day),
                    "yesterday_price": close,
                }

    def ticks(self) -> Iterator[tuple[float, dict]]:
        for second in SECONDS:
            for symbol in self.sample(SYMBOLS, 4):
                event_time = second + self.choice([0, 0, 0.000001, 0.5, 0.999999])
                row = (
                    heartbeat(event_time)
                    if self.random() < 0.3
                    else self._trade(event_time)
                )
                for _ in range(self.choice([1, 1, 1, 1, 2, 3])):
                    yield event_time, self._with_nulls({**row, "symbol": symbol})

    def archived_ticks(self) -> list[dict]:
        rows = [
            {**row, "received_at": at(self._arrival(event_time))}
            for event_time, row in self.ticks()
        ]
        return sorted(rows, key=itemgetter("received_at"))

    def frames(self) -> Iterator[dict]:
        control_payloads = [
            '{"event": "pong"}',
            '{"event": "data", "data": []}',
            '{"event": "data"}',
        ]
        for event_time, row in self.ticks():
            event = self.choice(["data"] * 20 + ["DATA", "snapshot"])
            payload = (
                self._corrupted(row)
                if self.random() < 0.95
                else self.choice(control_payloads)
            )
            yield frame(payload, self._arrival(event_time), event)

    def bars(self) -> Iterator[tuple[float, dict]]:
        for second in SECONDS:
            # Most symbols track the same base price so that they are correlated.
            base_price = self._price()
            for symbol in dict.fromkeys(SYMBOLS):
                is_inactive = symbol == "b" and second % 20 < 12
                for _ in range(
                    self.choice([0, 1, 1, 1, 1, 1, 2]) * SYMBOLS.count(symbol)
                ):
                    price = (
                        self._price()
                        if symbol == "50"
                        else base_price + self.choice([0, 0.01])
                    )
                    size = (
                        0
                        if is_inactive
                        else self.choice([0, 1, 1, 2, 5, 5, 90, -5, 2**31])
                    )
                    row = bar(second, price, size, symbol=symbol)
                    yield second, self._with_nulls(row | self._window_fault(second))

    def averages(self) -> Iterator[tuple[float, dict]]:
        for window_end in SECONDS[90:]:
            for symbol in SYMBOLS[1:5]:
                for window_seconds in self.sample([5, 5, 10, 15, 15, 20], 3):
                    row = make_average(
                        window_end,
                        window_seconds,
                        self._price(),
                        self.randrange(4),
                        symbol=symbol,
                    )
                    if self.random() < 0.2:
                        row["sma_5"] = row.pop("sma_value")
                        row["5_data_count"] = row["data_count"] = row.pop(
                            "window_data_count"
                        )
                        row["first_in_window"] = row["last_in_window"] = at(
                            window_end - self.randrange(7)
                        )
                    yield window_end, self._with_nulls(
                        row | self._window_fault(window_end)
                    )

    def topic(self, rows: Iterator[tuple[float, dict]]) -> list[dict]:
        messages = [
            message(
                self._corrupted(row),
                self._arrival(event_time),
                msg_partition=self.randrange(3),
            )
            for event_time, row in rows
        ]
        return sorted([message(None), *messages], key=itemgetter("msg_time"))

    def _trade(self, event_time: float) -> dict:
        price = self._price()
        row = trade(
            event_time,
            price=self.choice([price] * 60 + [0.0, -1.0, 900.0, 1e6]),
            size=self.choice([1, 1, 2, 3, 5, 5, 0, -5, 2**31 - 1]),
            type=self.choice(["EQUITY"] * 8 + ["ETF", "Heartbeat"]),
            exchange=self.choice(["MAIN", "SIDE"]),
            bid=price - self.choice([0, 0.5, 0.5, price]),
            ask=price + self.choice([0, 0.5, 0.5, -1]),
            volume=int(event_time) % 1000 + self.randrange(3),
            is_continuous=True,
            serial=str(self.randrange(2)),
            yesterday_price=self.choice([100.0, 100.0, 200.0, 0.0]),
        )
        return row if self.random() < 0.96 else {**row, "time": self.choice(_BAD_TIMES)}

    def _price(self) -> float:
        return self.choice([97.0, 99.99, 100.0, 100.005, 100.01, 100.5, 103.0])

    def _arrival(self, event_time: float) -> float:
        return event_time + self.choice(_DELAYS)

    def _window_fault(self, second: int) -> dict:
        faults = [
            {"type": "other"},
            {"end_time": at(second + 40)},
            {"emitted_at": at(second + 33.4999)},
            {"last_data_time": at(second + 1)},
            {"real_or_filled": "REAL"},
            {"price_change_percentage": 7.0},
            {"yesterday_price": 0.0},
        ]
        return self.choice(faults) if self.random() < 0.15 else {}

    def _with_nulls(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.02 else value for name, value in row.items()
        }

    def _corrupted(self, row: dict) -> dict | str:
        random_value = self.random()
        if random_value < 0.02:
            return self.choice([*_BROKEN_JSON, as_json(row)[:-1], as_json(row)[:40]])
        if random_value < 0.12:
            return {**row, self.choice([*row, "unknown"]): self.choice(_MISTYPED)}
        if random_value < 0.4:
            return {
                name: self._respelt(name, value)
                for name, value in reversed(row.items())
            }
        return row

    @staticmethod
    def _respelt(name: str, value: object) -> object:
        """Return an equivalent representation: datetimes in UTC, all-digit time and serial as ints."""
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return (
            int(value) if name in ("time", "serial") and str(value).isdigit() else value
        )
