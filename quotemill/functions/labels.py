"""Text formatting for the ticker, sector and trend reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, format_string, lit, when

from quotemill.functions.numbers import round_two_decimals

# Report line formats. Downstream consumers parse these, so wording and spacing must not change.
# The sector report is in Italian.
TICKER_LINE = "(%s,%s,%s,%s,%s)"
SECTOR_LINE = "Risultati per il settore : %s: %s"
SECTOR_YEAR_ENTRY = "Per l' anno %d : Volume annuale medio: %s , Percentuale annuale media: %s, Quotazione giornaliera media: %s"
ENTRY_SEPARATOR = " - "
TREND_LINE = "((%s),%s)"
TREND_LABEL = "%d: %s%d%%"
COMPANY_SEPARATOR = "; "


def two_decimal_text(value: Column) -> Column:
    """Format a value like ``12.50`` regardless of locale. Never emits ``-0.00``; null becomes ``NaN``."""
    return when(value.isNull(), "NaN").otherwise(
        format_string("%.2f", round_two_decimals(value))
    )


def format_trend_label(year: Column, pct: Column) -> Column:
    """Format one year of a trend, e.g. ``2017: +3%``, ``2016: -1%`` or ``2018: 0%``."""
    return format_string(TREND_LABEL, year, when(pct > 0, "+").otherwise(""), pct)


def format_trend_labels(
    signature: Column, years: Sequence[int], separator: str = ", "
) -> Column:
    """Format and join the labels for ``signature``, an array with one integer percentage for each of ``years``."""
    labels = [
        format_trend_label(lit(year), signature[index])
        for index, year in enumerate(sorted(set(years)))
    ]
    return concat_ws(separator, *labels)


def format_sector_year_entry(
    year: Column, volume: Column, change: Column, close: Column
) -> Column:
    """Format one year's mean volume, change and close for the sector report."""
    return format_string(
        SECTOR_YEAR_ENTRY, year, *map(two_decimal_text, (volume, change, close))
    )


def format_ticker_line(
    ticker: Column, change: Column, low: Column, high: Column, volume: Column
) -> Column:
    """A line of the ticker report, ``(AAA,150.0,50.0,125.0,138)``; an undefined change is ``NaN``."""
    metrics = [
        coalesce(value.cast("string"), lit("NaN"))
        for value in (change, low, high, volume)
    ]
    return format_string(TICKER_LINE, ticker, *metrics)


def format_sector_line(sector: Column, yearly_entries: Column) -> Column:
    """Format a sector report line: a heading followed by the sector's yearly entries."""
    return format_string(SECTOR_LINE, sector, yearly_entries)


def format_trend_line(
    signature: Column, years: Sequence[int], companies: Column
) -> Column:
    """A line of the trend report: ``((2016: +10%,2017: -5%,2018: 0%),ALPHA, INC.; BETA CORP)``."""
    return format_string(
        TREND_LINE, format_trend_labels(signature, years, separator=","), companies
    )
