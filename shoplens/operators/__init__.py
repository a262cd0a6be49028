"""Reusable DataFrame operators: rows per key, intervals and windows, hourly series, relevance and facets."""
