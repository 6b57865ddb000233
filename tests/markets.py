"""Builders for small market test datasets. All companies, quotes and malformed lines are synthetic."""

import datetime
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources import schemas

FEED_START = datetime.datetime(2019, 1, 14, 22, tzinfo=datetime.UTC)

day = datetime.date.fromisoformat


def make_quote(ticker, date, close, volume=100, **overrides) -> dict:
    """Build a price history row. The other price columns default to ``close``."""
    date = day(date) if isinstance(date, str) else date
    prices = dict.fromkeys(("open", "close", "adj_close", "low", "high"), close)
    return {"ticker": ticker, "date": date, "volume": volume, **prices, **overrides}


def make_daily_quotes(
    ticker, closes: Iterable[float], start="2016-01-01"
) -> list[dict]:
    """Build quotes for consecutive calendar days."""
    return [
        make_quote(ticker, day(start) + datetime.timedelta(offset), close)
        for offset, close in enumerate(closes)
    ]


def make_yearly_quotes(
    ticker, *pct_changes: float | None, first_year=2016
) -> list[dict]:
    """Build two quotes per year with the given percent changes. ``None`` skips a year."""
    return [
        row
        for year, pct_change in enumerate(pct_changes, start=first_year)
        if pct_change is not None
        for row in (
            make_quote(ticker, f"{year}-01-04", 100.0),
            make_quote(ticker, f"{year}-12-28", 100.0 + pct_change),
        )
    ]


def make_listing(
    ticker, name=None, sector="TECH", industry="CHIPS", exchange="NYSE"
) -> dict:
    """Build a stock directory row."""
    return {
        "ticker": ticker,
        "exchange": exchange,
        "name": name,
        "sector": sector,
        "industry": industry,
    }


def update(update_id, minute, ticker, date, close=None, delay=0) -> dict:
    """Build a price update sent ``minute`` minutes after ``FEED_START``. Omit ``close`` for a delete event."""
    sent_at = FEED_START + datetime.timedelta(minutes=minute)
    received_at = sent_at + datetime.timedelta(minutes=delay)
    op, volume = ("delete", None) if close is None else ("put", 100)
    return make_quote(
        ticker,
        date,
        close,
        volume,
        update_id=update_id,
        sent_at=sent_at,
        received_at=received_at,
        op=op,
    )


def make_listing_upsert(change_id, date, ticker, **attributes) -> dict:
    """Build a change event that upserts a listing."""
    return {
        **make_listing(ticker, **attributes),
        "change_id": change_id,
        "effective_date": day(date),
        "op": "put",
    }


def make_delisting(change_id, date, ticker, successor=None) -> dict:
    """Build a change event that delists a ticker."""
    return dict(
        change_id=change_id,
        effective_date=day(date),
        op="delist",
        ticker=ticker,
        successor=successor,
    )


def make_archive_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build one archive row per line of each file."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the named market table."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    )


def create_market_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named market table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_market(output_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every market table as Parquet. Omitted tables are written empty."""
    for table_name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files to ``output_dir`` and return its path."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


_TICKERS = [
    "A",
    "a",
    "A ",
    "",
    "B.B",
    'Q"T',
    "C,D",
    "Ｚ",
    "𠮷",
    "null",
    "T1",
    "T2",
    "T3",
    "T4",
    "T5",
    "T6",
]
_NAMES = [
    None,
    "",
    "A",
    "ACME, INC.",
    "acme, inc.",
    "X; SONS",
    'THE "NEW" CO',
    "A\\S",
    "ＺED",
    "𠮷 PLC",
    "É" * 3000,
]
_SECTORS = [
    None,
    "",
    "N/A",
    "TECH",
    "Tech",
    "TECH ",
    "OIL, GAS/COAL",
    "1",
    "__HIVE_DEFAULT_PARTITION__",
    "S" * 400,
]
_INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_VOLUMES = [None, 0, -1, 2**40]
_MALFORMED_LINES = [
    "",
    ",",
    '"',
    "ticker",
    "ticker,",
    "A,1,2",
    'A"B,1,1,1,1,1,1,2016-01-04',
    "A,1,1,1,1,1,1,2016-02-30",
]


def generate_edge_case_market(seed: int = 7) -> dict[str, list[dict]]:
    """Generate market tables dominated by edge cases, with low cardinality to force ties and duplicates."""
    rng = random.Random(seed)
    year_boundaries = [
        datetime.date(year, *month_day)
        for year in range(2007, 2020)
        for month_day in ((1, 1), (12, 31))
    ]
    month_ends = [
        datetime.date(year, month, 28)
        for year in range(2015, 2019)
        for month in range(1, 13)
    ]
    consecutive_days = [
        day("2017-06-01") + datetime.timedelta(offset) for offset in range(260)
    ]

    def random_price():
        return (
            rng.choice(_INVALID_PRICES)
            if rng.random() < 0.15
            else rng.choice([8.0, 10.0, 10.25, 12.0, 16.0])
        )

    def random_quote(ticker, date):
        volume = (
            rng.choice(_EDGE_CASE_VOLUMES)
            if rng.random() < 0.15
            else rng.choice([100, 300, 2000])
        )
        return make_quote(
            ticker,
            date,
            random_price(),
            volume,
            open=random_price(),
            adj_close=random_price(),
            low=random_price(),
            high=random_price(),
        )

    def random_listing(ticker):
        exchange = rng.choice([None, "NYSE", "NASDAQ"])
        industry = rng.choice([None, "N/A", "CHIPS", "CHIPS"])
        return make_listing(
            ticker, rng.choice(_NAMES), rng.choice(_SECTORS), industry, exchange
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    def make_csv_archive(rows, columns):
        def format_field(value):
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set('",') or rng.random() < 0.1
                else text
            )

        lines = shuffle_with_duplicates(
            [",".join(format_field(row[name]) for name in columns) for row in rows]
            + _MALFORMED_LINES
        )
        return make_archive_rows(
            {"a b.csv": lines[::2], "_A/1.csv": lines[1::2], "header.csv": ["ticker,x"]}
        )

    prices = [
        random_quote(
            rng.choice([*_TICKERS, None]), rng.choice([*year_boundaries, None])
        )
        for _ in range(500)
    ]
    prices += [
        random_quote(ticker, date)
        for ticker in _TICKERS[:3]
        for date in consecutive_days
    ]
    prices += [
        make_quote(ticker, date, rng.uniform(9, 11))
        for ticker in _TICKERS[3:]
        for date in month_ends
    ]
    prices += [
        make_quote(f"COPY{n}", date, 10.0 + date.month)
        for n in range(8)
        for date in month_ends
    ]
    prices += [make_quote("FLAT", date, 5.1) for date in month_ends + consecutive_days]
    prices += [
        row
        for n in range(6)
        for row in make_yearly_quotes(f"NEAR{n}", n // 2, -2.5, 2.5)
    ] + make_yearly_quotes("UNLISTED", 1, 2, 3)
    stocks = [
        random_listing(ticker)
        for ticker in [*_TICKERS, *_TICKERS[::2], None, "UNQUOTED"]
    ]
    stocks += [
        make_listing(f"{prefix}{n}", f"{prefix} {n}")
        for prefix in ("COPY", "NEAR")
        for n in range(8)
    ]
    stocks += [make_listing("FLAT", "FLAT", sector="STILL")]

    updates = []
    for event_id in range(300):
        ticker, date = rng.choice([*_TICKERS, "NEW"]), rng.choice(
            [*year_boundaries[16:], day("2019-01-14")]
        )
        message = update(
            event_id,
            rng.randrange(0, 240, 30),
            ticker,
            date,
            delay=rng.choice([0, 60, 61]),
        )
        updates.append(
            message
            if rng.random() < 0.3
            else {**message, **random_quote(ticker, date), "op": "put"}
        )
    changes = []
    for event_id in range(60):
        ticker, date = rng.choice([*_TICKERS[2:], "NEW"]), str(
            rng.choice(year_boundaries[::3])
        )
        delisting = make_delisting(
            event_id, date, ticker, rng.choice([None, *_TICKERS])
        )
        changes.append(
            delisting
            if rng.random() < 0.6
            else {**delisting, **random_listing(ticker), "op": "put"}
        )

    return {
        "prices": shuffle_with_duplicates(prices),
        "stocks": shuffle_with_duplicates(stocks),
        "price_lines": make_csv_archive(prices, schemas.PRICE_COLUMNS),
        "stock_lines": make_csv_archive(stocks, schemas.STOCK_COLUMNS),
        "price_updates": shuffle_with_duplicates(updates),
        "listing_changes": shuffle_with_duplicates(changes),
        "trading_days": [
            {"date": date}
            for date in {*consecutive_days, *year_boundaries[4:]}
            if date.weekday() < 6
        ],
    }
