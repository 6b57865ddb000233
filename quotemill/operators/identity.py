"""Entity resolution: identify the tickers and names that belong to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    md5,
    overlay,
    sequence,
    struct,
    unhex,
    when,
)

from quotemill.functions.dates import DateLike
from quotemill.functions.names import (
    name_key,
    name_stem,
    extract_series_markers,
    share_class_root,
)
from quotemill.operators.graph import (
    edges_within,
    resolve_pointer_chains,
    with_component,
)
from quotemill.operators.listings import (
    is_delisting,
    get_latest_listing_changes,
    summarize_between_boundaries,
)
from quotemill.operators.quotes import PERIOD_END, PERIOD_START, filter_by_period
from quotemill.operators.tickers import (
    close_range_aggregates,
    compute_metrics_from_summaries,
    rank_by_change,
)
from quotemill.skew import join_lookup, with_group_totals
from quotemill.sources.scratch import checkpoint, materialize


def count_ticker_names(stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the rows (``n_rows``) per ``ticker`` and ``name`` across the directory and its change log."""
    ticker_names = stocks.select("ticker", "name").unionByName(
        changes.select("ticker", "name")
    )
    valid_names = ticker_names.filter(col("ticker").isNotNull() & (col("name") != ""))
    return valid_names.groupBy("ticker", "name").agg(count("*").alias("n_rows"))


def company_families(stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Assign each named ticker a ``family``: the minimum ticker transitively connected to it by shared names.

    ``n_tickers`` and ``n_names`` give the family's size. Each name is attributed to its minimum
    ticker, so the graph only needs ticker nodes.
    """
    edges = checkpoint(
        with_group_totals(
            count_ticker_names(stocks, changes),
            ["name"],
            spread="ticker",
            lowest=(F.min, col("ticker")),
        ).select("ticker", "lowest")
    )
    tickers = edges.groupBy("ticker").agg(
        count_if(col("ticker") == col("lowest")).alias("own_names")
    )
    families = with_component(tickers, "ticker", edges, "family")
    return with_group_totals(
        families,
        ["family"],
        spread="ticker",
        n_tickers=(F.sum, lit(1)),
        n_names=(F.sum, col("own_names")),
    ).drop("own_names")


def ticker_successors(changes: DataFrame) -> DataFrame:
    """Resolve each delisted ticker that has a successor to its ``final_ticker``, following renames and takeovers.

    ``outcome`` is the final ticker's status (``live`` or ``delisted``), or ``loop`` if the path leads to a cycle.
    """
    delisted = checkpoint(_get_delisted_tickers(changes).drop("date"))
    pointers = delisted.filter(col("successor").isNotNull()).toDF("node", "target")
    paths = resolve_pointer_chains(pointers).toDF("ticker", "final_ticker", "n_steps")
    delisted_flags = delisted.select(
        col("ticker").alias("final_ticker"), lit(True).alias("delisted")
    )
    outcome = (
        when(col("final_ticker").isNull(), "loop")
        .when(col("delisted"), "delisted")
        .otherwise("live")
    )
    return join_lookup(paths, delisted_flags, ["final_ticker"], "left").select(
        *paths.columns, outcome.alias("outcome")
    )


def compute_rename_adjusted_ticker_stats(
    prices: DataFrame,
    changes: DataFrame,
    start: DateLike | None = PERIOD_START,
    end: DateLike | None = PERIOD_END,
) -> DataFrame:
    """Compute the ticker ranking, attributing each renamed ticker's quotes to its final symbol.

    A delisting is a rename if the successor has no earlier quotes; otherwise it is a takeover.
    Takeovers and cyclic renames are ignored. Quotes under an old symbol on or after its rename
    date are dropped. ``n_symbols`` counts the symbols merged into each row.
    """
    delisted = checkpoint(
        _get_delisted_tickers(changes).filter(col("successor").isNotNull())
    )
    summaries = materialize(
        summarize_between_boundaries(
            filter_by_period(prices, start, end), delisted, close_range_aggregates()
        )
    )
    first_dates = materialize(
        summaries.groupBy(col("ticker").alias("successor")).agg(
            F.min("first_date").alias("debut")
        )
    )
    is_takeover = (col("debut") < col("date")).eqNullSafe(True)
    renamed = checkpoint(
        join_lookup(delisted, first_dates, ["successor"], "left").filter(~is_takeover)
    )
    paths = resolve_pointer_chains(
        renamed.select("ticker", "successor").toDF("node", "target")
    ).dropna()
    rename_lookup = renamed.join(
        paths.withColumnRenamed("node", "ticker"), "ticker"
    ).select("ticker", "date", "end")
    valid_summaries = summaries.join(rename_lookup, "ticker", "left").filter(
        col("date").isNull() | (col("first_date") < col("date"))
    )
    remapped = valid_summaries.withColumns(
        {"symbol": col("ticker"), "ticker": coalesce("end", "ticker")}
    )
    return rank_by_change(
        compute_metrics_from_summaries(remapped, n_symbols=count_distinct("symbol"))
    )


def match_company_names(stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Map each ``name`` to its company's ``canonical_name``, the most frequent spelling.

    Names match if they have the same :func:`~quotemill.functions.names.name_key`. Within the share
    classes of one root symbol, they may also differ in legal form and by one typo, but never in a
    numeral or series letter. Fuzzy matching requires a shared root symbol because a single letter can
    otherwise distinguish two companies. ``n_spellings`` counts the company's distinct names.
    """
    ticker_names = checkpoint(
        count_ticker_names(stocks, changes).withColumn("key", name_key(col("name")))
    )
    name_counts = ticker_names.groupBy("name", md5("key").alias("key_id")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    companies = with_component(
        name_counts, "key_id", _build_fuzzy_match_edges(ticker_names), "company"
    )
    sort_key = struct(
        (-col("n_rows")).alias("rarity"), length("name").alias("length"), "name"
    )
    return with_group_totals(
        companies,
        ["company"],
        spread="name",
        best=(F.min, sort_key),
        n_spellings=(F.sum, lit(1)),
    ).select("name", col("best.name").alias("canonical_name"), "n_spellings")


def with_canonical_names(stocks: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each name in the directory with its canonical name from :func:`match_company_names`."""
    replacements = matches.filter(col("name") != col("canonical_name")).select(
        "name", "canonical_name"
    )
    joined = join_lookup(stocks, checkpoint(replacements), ["name"], "left")
    return joined.withColumn("name", coalesce("canonical_name", "name")).select(
        *stocks.columns
    )


def _get_delisted_tickers(changes: DataFrame) -> DataFrame:
    """Return the tickers whose latest change is a delisting, with its ``date`` and ``successor``, if any."""
    latest = get_latest_listing_changes(
        changes.select("ticker", "effective_date", "change_id", "op", "successor")
    )
    return latest.filter(is_delisting()).select(
        "ticker", "successor", col("effective_date").alias("date")
    )


def _build_fuzzy_match_edges(ticker_names: DataFrame) -> DataFrame:
    """Build edges between names whose stems match after deleting at most one character from each.

    Names are blocked by root symbol and series. Symmetric deletion detects one insertion, deletion,
    substitution or transposition without pairwise comparison, provided most of each stem is shared.
    Stems can be thousands of characters long, so only hashes of the variants are shuffled.
    """
    name = col("name")
    blocking_key = md5(
        concat(md5(share_class_root(col("ticker"))), extract_series_markers(name))
    )
    stems = ticker_names.select(
        blocking_key.alias("block"),
        md5("key").alias("key_id"),
        name_stem(name).alias("stem"),
    ).distinct()
    stems_with_counts = with_group_totals(
        checkpoint(stems), ["block"], spread="key_id", n_stems=(F.sum, lit(1))
    )
    positions = explode(sequence(lit(1), length("stem") + 1))
    variant = overlay("stem", lit(""), "position", 1)
    variants = stems_with_counts.filter(col("n_stems") > 1).withColumn(
        "position", positions
    )
    valid_variants = variants.filter(
        (variant == col("stem")) | (2 * length(variant) > length("stem"))
    )
    hashes = valid_variants.select(
        "key_id", unhex(md5(concat("block", variant))).alias("variant")
    )
    return edges_within(hashes, "variant", "key_id")
