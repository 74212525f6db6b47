"""Exceptions that fail a job with an actionable error message."""


class KerbwatchError(Exception):
    """Base class for errors explicitly raised by this library."""


class MissingInputError(KerbwatchError, FileNotFoundError):
    """A required file, directory or stored table is missing or only partially written."""


class SchemaError(KerbwatchError, ValueError):
    """A required column is missing or has the wrong type."""


class ConfigurationError(KerbwatchError, ValueError):
    """The Spark session or job configuration is invalid for this job."""
