"""Exceptions raised by jobs on invalid input."""


class InvalidInput(ValueError):
    """Raised when invalid input data or arguments would make a job's result incorrect."""
