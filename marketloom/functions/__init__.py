"""Scalar Column expressions: time conversions and payload decoding helpers."""
