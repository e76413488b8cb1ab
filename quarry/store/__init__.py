"""Named and versioned tables, feature views, data sets, model versions,
run history and lineage."""
