"""Exceptions raised by songlab."""


class InvalidInputError(ValueError):
    """Raised when a job's input table or argument is invalid. The message is user-facing."""
