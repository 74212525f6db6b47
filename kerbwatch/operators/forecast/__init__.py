"""Hourly time series, features and forecasts per junction.

Tickets are aggregated to hourly counts first. Each junction then has at most one row per hour, so
high-volume junctions do not cause data skew.
"""
