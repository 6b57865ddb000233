"""Models trained on the price history. Fitting runs in Spark; only the small parameter sets are collected."""
