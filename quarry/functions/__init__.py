"""Column expressions: keyed random draws, the normal quantile, coded dates and
times, text helpers."""
