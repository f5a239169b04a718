"""DataFrame-to-DataFrame operators of the market-data jobs."""
