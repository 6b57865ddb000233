"""Build the trend report, which groups companies with identical rounded yearly price changes.

A company is a name in the stock directory together with its quoted tickers. Its yearly change is the
mean across those tickers, and is null if any of them has no quotes that year or a first close of zero.
Its signature is the array of yearly changes, rounded to whole percentages and ordered by year.

The pipeline is ``year_grid``, ``company_year_change``, ``trend_signature``, ``group_by_trend``
and ``filter_shared_trends``. Where accepted, ``extra_keys`` lists additional grouping columns.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from quotemill.functions.aggregates import mean_if_complete, collect_ordered
from quotemill.functions.dates import trade_year
from quotemill.functions.labels import (
    COMPANY_SEPARATOR,
    format_trend_label,
    format_trend_labels,
)
from quotemill.functions.numbers import round_float_noise, pct_change, round_pct
from quotemill.operators.directory import with_company
from quotemill.operators.quotes import (
    PERIOD_END,
    PERIOD_START,
    TREND_YEARS,
    filter_by_years,
    filter_valid_quotes,
)
from quotemill.operators.summaries import summarize_ticker_years
from quotemill.skew import with_group_totals
from quotemill.sources.scratch import checkpoint

MissingYearPolicy = Literal["zero", "drop"]


def latest_years(prices: DataFrame, n_years: int = len(TREND_YEARS)) -> tuple[int, ...]:
    """Return the ``n_years`` years ending at the latest quote, or at ``PERIOD_END`` if there are no quotes."""
    last_year = (
        filter_valid_quotes(prices).agg(trade_year(F.max("date"))).first()[0]
        or PERIOD_END.year
    )
    return tuple(range(last_year - n_years + 1, last_year + 1))


def year_grid(
    summary: DataFrame, stocks: DataFrame, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return one row per company, summarized ticker and year, with null closes for years without quotes."""
    return _fill_missing_years(
        _collect_closes_by_year(summary, stocks), lit(sorted(set(years)))
    )


def company_ticker_years(
    prices: DataFrame, stocks: DataFrame, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Build the :func:`year_grid` for the tickers quoted in ``years``."""
    return year_grid(
        summarize_ticker_years(filter_by_years(prices, years)), stocks, years
    )


def company_year_change(grid: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_tickers``, ``avg_pct_change`` and the report ``label`` per company and year."""
    avg_change = mean_if_complete(pct_change(col("first_close"), col("last_close")))
    label = format_trend_label(
        col("year"), coalesce(round_pct(col("avg_pct_change")), lit(0))
    )
    return (
        grid.groupBy(*extra_keys, "name", "year")
        .agg(
            count("*").alias("n_tickers"),
            round_float_noise(avg_change).alias("avg_pct_change"),
        )
        .withColumn("label", label)
    )


def trend_signature(
    changes: DataFrame,
    missing: MissingYearPolicy = "zero",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each company's ``signature`` and a ``complete`` flag that is true if no yearly change is null.

    With ``missing="zero"``, a null change counts as 0%, so missing data looks like a flat year.
    With ``missing="drop"``, incomplete companies are excluded.
    """
    signatures = (
        changes.withColumn("pct", round_pct(col("avg_pct_change")))
        .groupBy(*extra_keys, "name")
        .agg(
            collect_ordered(coalesce("pct", lit(0)), col("year")).alias("signature"),
            bool_and(col("pct").isNotNull()).alias("complete"),
        )
    )
    return _apply_missing_year_policy(signatures, missing)


def signatures_from_summary(
    summary: DataFrame,
    stocks: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    missing: MissingYearPolicy = "zero",
) -> DataFrame:
    """Combine the steps through :func:`trend_signature` in one aggregation. ``summary`` must cover only ``years``."""
    yearly_closes = [try_element_at("closes", lit(year)) for year in sorted(set(years))]
    means = [
        round_float_noise(
            mean_if_complete(pct_change(c["first_close"], c["last_close"]))
        )
        for c in yearly_closes
    ]
    companies = (
        _collect_closes_by_year(summary, stocks)
        .groupBy("name")
        .agg(array(*map(round_pct, means)).alias("pcts"))
    )
    signature = transform("pcts", lambda pct: coalesce(pct, lit(0)))
    is_complete = forall("pcts", isnotnull)
    return _apply_missing_year_policy(
        companies.select(
            "name", signature.alias("signature"), is_complete.alias("complete")
        ),
        missing,
    )


def company_signatures(
    prices: DataFrame,
    stocks: DataFrame,
    years: Sequence[int] = TREND_YEARS,
    missing: MissingYearPolicy = "zero",
) -> DataFrame:
    """Compute each company's :func:`trend_signature` from raw quotes and the stock directory."""
    return signatures_from_summary(
        summarize_ticker_years(filter_by_years(prices, years)), stocks, years, missing
    )


def with_group_size(signatures: DataFrame) -> DataFrame:
    """Add ``group_size``, the number of companies that share each signature.

    The result keeps one row per company, so it scales to arbitrarily large groups.
    """
    return with_group_totals(
        checkpoint(signatures), ["signature"], spread="name", group_size=(F.sum, lit(1))
    )


def group_by_trend(signatures: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Group by signature, concatenating the sorted names as ``companies`` and counting them as ``n_companies``.

    The report format stores a whole group in a single string. For groups too large to fit in one row,
    use :func:`with_group_size`.
    """
    companies = array_join(sort_array(collect_list("name")), COMPANY_SEPARATOR)
    return signatures.groupBy(*extra_keys, "signature").agg(
        companies.alias("companies"), count("*").alias("n_companies")
    )


def filter_shared_trends(groups: DataFrame, min_size: int = 2) -> DataFrame:
    """Keep the groups with at least ``min_size`` companies."""
    return groups.filter(col("n_companies") >= min_size)


def format_trend_groups(
    groups: DataFrame, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Format each group's signature as a ``trend`` string, e.g. ``2016: +10%, 2017: -5%, 2018: 0%``."""
    return groups.select(
        format_trend_labels(col("signature"), years).alias("trend"),
        "companies",
        "n_companies",
    )


def first_groups(groups: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` formatted groups, ordered by ``companies`` and ``trend``."""
    return groups.orderBy("companies", "trend").limit(k)


def build_trend_groups_from_summary(
    summary: DataFrame,
    stocks: DataFrame,
    years: Sequence[int],
    min_size: int = 2,
    missing: MissingYearPolicy = "zero",
) -> DataFrame:
    """Build formatted trend groups from ticker-year summaries. ``summary`` must cover only ``years``."""
    signatures = signatures_from_summary(summary, stocks, years, missing)
    return format_trend_groups(
        filter_shared_trends(group_by_trend(signatures), min_size), years
    )


def same_trend_groups(
    prices: DataFrame,
    stocks: DataFrame,
    years: Sequence[int] | None = TREND_YEARS,
    min_size: int = 2,
    missing: MissingYearPolicy = "zero",
) -> DataFrame:
    """Find groups of companies with the same trend over ``years``, or over the latest three years if ``None``."""
    years = latest_years(prices) if years is None else years
    return build_trend_groups_from_summary(
        summarize_ticker_years(filter_by_years(prices, years)),
        stocks,
        years,
        min_size,
        missing,
    )


def rolling_trend_groups(
    prices: DataFrame,
    stocks: DataFrame,
    first_year: int = PERIOD_START.year,
    last_year: int = PERIOD_END.year,
    window_size: int = len(TREND_YEARS),
) -> DataFrame:
    """Find same-trend groups for every rolling window of ``window_size`` years in one scan of the quotes.

    Within a window, a company includes only the tickers quoted in that window and is dropped if any yearly
    change is null. The trend is returned as ``pct_1``, ``pct_2``, etc., starting at the window's ``first_year``.
    """
    tickers = _collect_closes_by_year(
        summarize_ticker_years(
            filter_by_years(prices, range(first_year, last_year + 1))
        ),
        stocks,
    )
    start_years = lit(list(range(first_year, last_year - window_size + 2))).cast(
        "array<int>"
    )
    years = sequence(col("first_year"), col("first_year") + (window_size - 1))
    windows = tickers.withColumn("first_year", explode(start_years)).filter(
        arrays_overlap(map_keys("closes"), years)
    )
    extra_keys = ["first_year"]
    signatures = trend_signature(
        company_year_change(
            _fill_missing_years(windows, years, extra_keys), extra_keys
        ),
        "drop",
        extra_keys,
    )
    trend_cols = [
        col("signature")[index].alias(f"pct_{index + 1}")
        for index in range(window_size)
    ]
    return filter_shared_trends(group_by_trend(signatures, extra_keys)).select(
        *extra_keys, *trend_cols, "companies", "n_companies"
    )


def _apply_missing_year_policy(
    signatures: DataFrame, missing: MissingYearPolicy
) -> DataFrame:
    if missing not in ("zero", "drop"):
        raise ValueError(f"missing must be 'zero' or 'drop', not {missing!r}.")
    return signatures.filter("complete") if missing == "drop" else signatures


def _collect_closes_by_year(summary: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one row per company and ticker, with a ``closes`` map from quoted year to first and last close."""
    entries = collect_list(struct("year", struct("first_close", "last_close")))
    return with_company(
        summary.groupBy("ticker").agg(map_from_entries(entries).alias("closes")), stocks
    )


def _fill_missing_years(
    tickers: DataFrame, years: Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    ticker_years = tickers.withColumn("year", explode(years)).withColumn(
        "slot", try_element_at("closes", "year")
    )
    return ticker_years.select(
        *extra_keys, "name", "ticker", "year", "slot.first_close", "slot.last_close"
    )
