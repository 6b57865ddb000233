"""DuckDB SQL fragments shared by the reference queries.

Relations are parenthesised subqueries, so they can be used anywhere a table name is valid.
"""

from collections.abc import Sequence

PERIOD_FILTER = "year(date) BETWEEN 2008 AND 2018"
PRICE_FIELDS = "ticker, open, close, adj_close, low, high, volume, date"
FIRST_CLOSE = "first(close ORDER BY date, close)"
LAST_CLOSE = "last(close ORDER BY date, close)"
MEAN_VOLUME = "(sum(volume) // count(*))::BIGINT"


def change(first: str = FIRST_CLOSE, last: str = LAST_CLOSE) -> str:
    """Build a percent change expression, by default from a group's first close to its last."""
    return f"(({last} - {first}) / nullif({first}, 0) * 100)"


def whole_percent(value: str) -> str:
    """Round ``value`` to eight decimals, then to an integer with ties toward positive infinity."""
    return f"try_cast(floor(try_cast({value} AS DECIMAL(37, 8)) + 0.5) AS BIGINT)"


def two_decimals(value: str) -> str:
    """Round ``value`` to eight decimals, then to two, as a DECIMAL."""
    return f"round(({value})::DECIMAL(37, 8), 2)"


def label(year: str, pct: str) -> str:
    """Format a year and its percent change as a trend label, such as ``2017: +3%``."""
    return f"({year} || ': ' || if({pct} > 0, '+', '') || {pct} || '%')"


def quotes(condition: str = PERIOD_FILTER, prices: str = "prices") -> str:
    """Select the valid rows of ``prices`` that match ``condition``."""
    return f"""(
        SELECT * FROM {prices}
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL AND isfinite(close) AND {condition})"""


def stock_attributes(*attributes: str, stocks: str = "stocks") -> str:
    """Select distinct tickers and ``attributes`` from ``stocks``, replacing null attributes with empty strings."""
    columns = ", ".join(f"coalesce({name}, '') AS {name}" for name in attributes)
    return f"(SELECT DISTINCT ticker, {columns} FROM {stocks} WHERE ticker IS NOT NULL)"


def ticker_years(quotes_sql: str) -> str:
    """Aggregate quotes by ticker and year."""
    return f"""(
        SELECT ticker, year(date)::INT AS year, min(date) AS first_date, {FIRST_CLOSE} AS first_close,
               max(date) AS last_date, {LAST_CLOSE} AS last_close, {change()} AS pct_change,
               sum(close) AS close_sum, try_cast(sum(volume) AS BIGINT) AS volume_sum, count(*) AS n_rows
        FROM {quotes_sql} GROUP BY ALL)"""


def yearly_means(enriched_quotes_sql: str, keys: Sequence[str] = ("sector",)) -> str:
    """Compute the ticker count and the mean volume, percent change and close by ``keys`` and year."""
    columns = ", ".join(keys)
    return f"""(
        SELECT {columns}, year, count(*) AS n_tickers,
               {two_decimals("sum(volume_sum) / sum(n_rows)")}::DOUBLE AS avg_volume,
               {two_decimals("avg(pct_change)")}::DOUBLE AS avg_pct_change,
               {two_decimals("sum(close_sum) / sum(n_rows)")}::DOUBLE AS avg_close
        FROM (SELECT {columns}, ticker, year(date)::INT AS year, {change()} AS pct_change,
                     sum(close) AS close_sum, sum(volume) AS volume_sum, count(*) AS n_rows
              FROM {enriched_quotes_sql} GROUP BY ALL)
        GROUP BY ALL)"""


def sector_trends(quotes_sql: str, stocks: str = "stocks") -> str:
    """Join quotes to their sectors and compute the yearly means for the sector report."""
    enriched_quotes_sql = f"(FROM {quotes_sql} JOIN {stock_attributes('sector', stocks=stocks)} USING (ticker))"
    return f"(SELECT * EXCLUDE (n_tickers) FROM {yearly_means(enriched_quotes_sql)})"


def sector_entries(trends_sql: str) -> str:
    """Format each sector report row as a text entry."""
    volume, pct, close = (
        f"coalesce({name}::VARCHAR::DECIMAL(37, 2)::VARCHAR, 'NaN')"
        for name in ("avg_volume", "avg_pct_change", "avg_close")
    )
    return f"""(
        SELECT sector, year,
               'Per l'' anno ' || year || ' : Volume annuale medio: ' || {volume}
               || ' , Percentuale annuale media: ' || {pct} || ', Quotazione giornaliera media: ' || {close} AS entry
        FROM {trends_sql})"""


def company_grid(
    prices: str = "prices", stocks: str = "stocks", first_year: int | str = 2016
) -> str:
    """Build one row per company, quoted ticker and year for the three years starting at ``first_year``."""
    summary_sql = ticker_years(
        quotes(f"year(date) - {first_year} BETWEEN 0 AND 2", prices)
    )
    return f"""(
        WITH summary AS {summary_sql}
        SELECT name, ticker, year, first_close, last_close
        FROM (SELECT *, ({first_year} + unnest([0, 1, 2]))::INT AS year
              FROM {stock_attributes("name", stocks=stocks)} WHERE ticker IN (SELECT ticker FROM summary))
        LEFT JOIN summary USING (ticker, year))"""


def company_changes(grid_sql: str) -> str:
    """Compute the mean percent change by company and year, or null if any ticker's change is null."""
    return f"""(
        SELECT name, year, count(*) AS n_tickers,
               if(count(pct) = count(*), round(avg(pct), 8), NULL) AS avg_pct_change
        FROM (SELECT *, {change("first_close", "last_close")} AS pct FROM {grid_sql}) GROUP BY name, year)"""


def trend_signatures(grid_sql: str) -> str:
    """Build each company's trend signature: its rounded yearly changes, as numbers and as labels."""
    return f"""(
        SELECT name, list(pct ORDER BY year) AS signature, list({label("year", "pct")} ORDER BY year) AS labels,
               bool_and(whole IS NOT NULL) AS complete
        FROM (SELECT *, {whole_percent("avg_pct_change")} AS whole, coalesce(whole, 0) AS pct
              FROM {company_changes(grid_sql)})
        GROUP BY name)"""


def trend_groups(signatures_sql: str, min_size: int = 2, separator: str = ", ") -> str:
    """Group companies by trend signature, keeping groups of at least ``min_size``."""
    return f"""(
        SELECT array_to_string(labels, '{separator}') AS trend,
               string_agg(name, '; ' ORDER BY name) AS companies, count(*) AS n_companies
        FROM {signatures_sql} GROUP BY labels HAVING count(*) >= {min_size})"""


def _csv_fields(lines_table: str) -> str:
    """Split CSV lines into an unquoted ``fields`` array, which is null unless the entire line parses."""
    return f"""(
        SELECT file_name, line_no, line, starts_with(line, 'ticker,') AS is_header,
               if(array_to_string(raw, '') = line || ',',
                  [if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2]) FOR f IN raw], NULL) AS fields
        FROM (SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),') AS raw FROM {lines_table}))"""


def _parse_price(text: str) -> str:
    number = f"try_cast({text} AS DOUBLE)"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({text}, '{number_pattern}') AND isfinite({number}), {number}, NULL)"


QUOTES = quotes()
ALL_QUOTES = quotes("TRUE")
TICKER_YEARS = ticker_years(QUOTES)
SECTOR_TICKER_YEARS = (
    f"(FROM {TICKER_YEARS} JOIN {stock_attributes('sector')} USING (ticker))"
)
SECTOR_TRENDS = sector_trends(QUOTES)
SIGNATURES = trend_signatures(company_grid())
COMPLETE_SIGNATURES = f"(FROM {SIGNATURES} WHERE complete)"

DAILY_CLOSES = """(
    SELECT ticker, date, max(close) AS close FROM prices
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(close) AND close > 0 GROUP BY ALL)"""

DAILY_VOLUMES = """(
    SELECT ticker, date, max(volume) AS volume FROM prices
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume >= 0 GROUP BY ALL)"""

DAILY_RETURNS = f"""(
    WITH closes AS {DAILY_CLOSES}
    SELECT today.ticker, today.date, today.close, before.close AS previous, today.close / before.close - 1 AS ret
    FROM closes today
    JOIN (SELECT date, lag(date) OVER (ORDER BY date) AS day_before FROM trading_days) USING (date)
    JOIN closes before ON before.ticker = today.ticker AND before.date = day_before)"""

PROFILE_RETURNS = f"""(
    WITH months AS (
        SELECT ticker, year(date) * 12 + month(date) - 1 AS month, arg_max(close, date) AS close
        FROM {DAILY_CLOSES} GROUP BY ALL)
    SELECT this.ticker, this.month, this.close / before.close - 1 AS ret
    FROM months this JOIN months before ON before.ticker = this.ticker AND before.month = this.month - 1
    WHERE this.month // 12 BETWEEN 2016 AND 2018
    QUALIFY count(*) OVER (PARTITION BY this.ticker) = 36)"""

LATEST_UPDATES = """(
    FROM price_updates
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, update_id DESC) = 1)"""

MERGED_PRICES = f"""(
    SELECT {PRICE_FIELDS} FROM prices ANTI JOIN price_updates USING (ticker, date)
    UNION ALL SELECT {PRICE_FIELDS} FROM {LATEST_UPDATES} WHERE op <> 'delete')"""

LATEST_LISTING_CHANGES = """(
    FROM listing_changes
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY effective_date DESC, change_id DESC) = 1)"""

DAILY_LISTING_CHANGES = """(
    FROM listing_changes QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY change_id DESC) = 1)"""

CHECKED_PRICE_LINES = rf"""(
    SELECT file_name, line_no, line, is_header, fields[1] AS ticker, {_parse_price("fields[2]")} AS open,
           {_parse_price("fields[3]")} AS close, {_parse_price("fields[4]")} AS adj_close, {_parse_price("fields[5]")} AS low,
           {_parse_price("fields[6]")} AS high,
           if(regexp_full_match(fields[7], '[+-]?\d+'), try_cast(fields[7] AS BIGINT), NULL) AS volume,
           if(regexp_full_match(fields[8], '\d\d\d\d-\d\d-\d\d') AND fields[8] >= '0001',
              try_cast(fields[8] AS DATE), NULL) AS date,
           CASE WHEN is_header THEN NULL WHEN fields[8] IS NULL THEN 'fields' WHEN ticker = '' THEN 'ticker'
                WHEN close IS NULL THEN 'close' WHEN volume IS NULL THEN 'volume' WHEN date IS NULL THEN 'date'
           END AS reason
    FROM {_csv_fields("price_lines")})"""

DELIVERED_PRICES = f"(SELECT {PRICE_FIELDS} FROM {CHECKED_PRICE_LINES} WHERE NOT is_header AND reason IS NULL)"

DELIVERED_STOCKS = f"""(
    SELECT fields[1] AS ticker, fields[2] AS exchange, fields[3] AS name, fields[4] AS sector, fields[5] AS industry
    FROM {_csv_fields("stock_lines")} WHERE NOT is_header AND len(fields) >= 5 AND fields[1] <> '')"""
