"""An exchange's trade history as a Spark data source, for batch and streaming reads.

The exchange answers a page at a time: up to ``limit`` trades from a trade id on, oldest
first, or the newest ones when no id is given. Ids rise with time, so both ends of a
window of time are found by bisection, and only the pages between them are requested, in
parallel: each partition is a range of ids. A stream's offsets are trade ids too.

:func:`tape_source` makes the data source from a function that requests one page::

    spark.dataSource.register(tape_source(fetch_page))
    spark.readStream.format("exchange_tape").option("symbol", "ETHUSDC").load()
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from fillmark.functions.shipping import ship_by_value
from fillmark.schemas import TAPE, TAPE_COLUMNS

ship_by_value(__name__)

#: fetch_page(symbol, from_id or None, limit) gives a list of trades as dicts, oldest first.
FetchPage = Callable[[str, "int | None", int], list]
FORMAT = "exchange_tape"
#: Pages that one task requests.
PAGES_PER_PARTITION = 20


@dataclass
class IdRange(InputPartition):
    """Trades with ``first <= id < after``."""

    first: int
    after: int


class Market:
    """One market's pages."""

    def __init__(self, fetch_page: FetchPage, options: dict):
        self.fetch_page, self.symbol, self.limit = fetch_page, options["symbol"], int(options.get("limit", 1000))

    def newest(self) -> int | None:
        page = self.fetch_page(self.symbol, None, self.limit)
        return page[-1]["id"] if page else None

    def first_since(self, time: int, after: int) -> int:
        """The smallest id from which on all trades below ``after`` have at least this time."""
        low, high = 0, after
        while low < high:
            middle = (low + high) // 2
            trade = next(self.trades(middle, high), None)  # the first one held, should ids be missing
            if trade is not None and trade["time"] < time:
                low = trade["id"] + 1
            else:
                high = middle
        return low

    def trades(self, first: int, after: int) -> Iterator[dict]:
        while first < after:
            page = self.fetch_page(self.symbol, first, self.limit)
            yield from (t for t in page if t["id"] < after)
            first = max(first + self.limit, page[-1]["id"] + 1 if page else 0)

    def ranges(self, first: int, after: int) -> list[IdRange]:
        step = self.limit * PAGES_PER_PARTITION
        return [IdRange(i, min(i + step, after)) for i in range(first, after, step)]

    def read(self, part: IdRange) -> Iterator[tuple]:
        number = lambda x: Decimal(str(x))
        for t in self.trades(part.first, part.after):
            yield (t["id"], self.symbol, number(t["price"]), number(t["qty"]), number(t["quoteQty"]), t["time"], t["isBuyerMaker"], t["isBestMatch"])


class _WindowReader(DataSourceReader):
    def __init__(self, market: Market, options: dict):
        self.market, self.start, self.end = market, options.get("start_ms"), options.get("end_ms")

    def partitions(self) -> list[IdRange]:
        newest = self.market.newest()
        if newest is None:
            return [IdRange(0, 0)]
        after = newest + 1 if self.end is None else self.market.first_since(int(self.end), newest + 1)
        first = 0 if self.start is None else self.market.first_since(int(self.start), after)
        return self.market.ranges(first, after) or [IdRange(0, 0)]

    def read(self, partition: IdRange) -> Iterator[tuple]:
        return self.market.read(partition)


class _IdStream(DataSourceStreamReader):
    def __init__(self, market: Market, options: dict):
        self.market, self.first = market, int(options.get("first_id", 0))

    def initialOffset(self) -> dict:
        return {"id": self.first}

    def latestOffset(self) -> dict:
        newest = self.market.newest()
        return {"id": self.first if newest is None else max(self.first, newest + 1)}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        return self.market.ranges(start["id"], end["id"])

    def read(self, partition: IdRange) -> Iterator[tuple]:
        return self.market.read(partition)


def tape_source(fetch_page: FetchPage) -> type[DataSource]:
    """A data source to register with a session.

    Options: ``symbol``; ``limit`` (page size); for batch reads ``start_ms`` and ``end_ms`` (a half-open
    window of trade times); for streams ``first_id``, the id to begin with.
    """
    class ExchangeTape(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self):
            return TAPE

        def reader(self, schema) -> DataSourceReader:
            return _WindowReader(Market(fetch_page, self.options), self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _IdStream(Market(fetch_page, self.options), self.options)

    return ExchangeTape


def fetch_tape(spark: SparkSession, fetch_page: FetchPage, symbol: str, start_ms: int, end_ms: int, limit: int = 1000) -> DataFrame:
    """Trades of ``symbol`` with ``start_ms <= time < end_ms``, once per id, with the tape schema."""
    spark.dataSource.register(tape_source(fetch_page))
    trades = spark.read.format(FORMAT).options(symbol=symbol, start_ms=start_ms, end_ms=end_ms, limit=limit).load()
    window = (F.col("time") >= start_ms) & (F.col("time") < end_ms)
    return trades.where(window).dropDuplicates(["id"]).select(*TAPE_COLUMNS)
