"""Input table schemas. For the two CSV inputs, column order matches the field order in the files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


PRICES_SCHEMA = StructType(
    _fields(
        ticker=StringType(),
        open=DoubleType(),
        close=DoubleType(),
        adj_close=DoubleType(),
        low=DoubleType(),
        high=DoubleType(),
        volume=LongType(),
        date=DateType(),
    )
)

STOCKS_SCHEMA = StructType(
    _fields(
        ticker=StringType(),
        exchange=StringType(),
        name=StringType(),
        sector=StringType(),
        industry=StringType(),
    )
)

PRICE_UPDATES_SCHEMA = StructType(
    _fields(
        update_id=LongType(),
        sent_at=TimestampType(),
        received_at=TimestampType(),
        op=StringType(),
    )
    + PRICES_SCHEMA.fields
)

LISTING_CHANGES_SCHEMA = StructType(
    _fields(change_id=LongType(), effective_date=DateType(), op=StringType())
    + STOCKS_SCHEMA.fields
    + _fields(successor=StringType())
)

ARCHIVED_LINES_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line=StringType())
)

TRADING_DAYS_SCHEMA = StructType(_fields(date=DateType()))

TABLE_SCHEMAS = {
    "prices": PRICES_SCHEMA,
    "stocks": STOCKS_SCHEMA,
    "price_lines": ARCHIVED_LINES_SCHEMA,
    "stock_lines": ARCHIVED_LINES_SCHEMA,
    "price_updates": PRICE_UPDATES_SCHEMA,
    "listing_changes": LISTING_CHANGES_SCHEMA,
    "trading_days": TRADING_DAYS_SCHEMA,
}

PRICE_COLUMNS = tuple(PRICES_SCHEMA.fieldNames())
STOCK_COLUMNS = tuple(STOCKS_SCHEMA.fieldNames())
LISTING_ATTRIBUTES = STOCK_COLUMNS[1:]
