"""Relational operators over DataFrames: ordered scans, routing, windows, top-N,
event time, enrichment joins, sketches and staged parsing."""
