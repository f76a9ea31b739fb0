"""Exceptions for job failures that the user can fix."""


class DeedbookError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(DeedbookError):
    """An input path does not exist or contains no data files."""


class MissingColumnsError(DeedbookError):
    """An input table is missing required columns."""


class ConfigurationError(DeedbookError):
    """The job cannot run safely with the given session configuration or paths."""


class ConvergenceError(DeedbookError):
    """A fit or estimate did not converge to the required tolerance within its limits."""
