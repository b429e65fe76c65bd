"""Decoders, row operators, joins and aggregates over DataFrames."""
