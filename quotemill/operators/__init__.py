"""DataFrame-to-DataFrame transformations. They do not publish output or depend on storage paths.

Two rules protect against data skew when one ticker accounts for much of the history. Quotes are
aggregated before joins, and per-ticker windows run on one row per day, so partition size is bounded
by the number of days. Where neither applies, :mod:`quotemill.skew` distributes the load.

Most are lazy. Those that rank, iterate or measure a lookup table trigger Spark jobs when called.
"""
