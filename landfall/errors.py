"""Non-retryable errors."""


class LandfallError(Exception):
    """Base class for all Landfall errors."""


class InvalidBatchError(LandfallError, ValueError):
    """Raised when a batch is invalid and cannot be written."""


class ColumnNameError(LandfallError, ValueError):
    """Raised when source fields map to an empty or duplicate column name."""


class ReservedColumnError(ColumnNameError):
    """Raised when a source column collides with a column added by the library."""


class MissingDayError(LandfallError, FileNotFoundError):
    """Raised when no data has been landed for the requested date."""


class UnknownHostError(LandfallError, ConnectionError):
    """Raised when the source host cannot be resolved, before any request is sent."""
