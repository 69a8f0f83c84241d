"""Custom exceptions raised by the library."""


class DataQualityError(ValueError):
    """Raised when input fails a required or explicitly enabled data quality check."""


class ModelTooLargeError(ValueError):
    """Raised when model state needed by every task, such as a list of classes, exceeds its size limit."""
