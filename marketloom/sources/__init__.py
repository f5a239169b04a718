"""Readers with explicit schemas, the watchlist and the request grids."""
