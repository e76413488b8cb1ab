"""DataFrame operators: joins by distance and interval, sampling, profiling,
time series, feature preprocessing, metrics and retrieval."""
