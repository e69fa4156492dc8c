"""Level reading jobs: deliver readings, keep the store in sync, and analyze the time series."""
