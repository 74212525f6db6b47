"""Kerbwatch: hotspots, forecasts and patrol plans from geotagged parking violations, on Spark."""

__version__ = "0.1.0"
