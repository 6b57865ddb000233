"""Column expressions for arithmetic, parsing, aggregation and report formatting. All run inside the JVM."""
