"""Exceptions raised by jobs for invalid input."""


class InputError(ValueError):
    """Raised when the input cannot be processed."""


class EmptyInputError(InputError):
    """Raised when the input has no usable rows, so any result would be misleading."""


class MissingColumnError(InputError):
    """Raised when a file is missing a required column."""
