"""Exceptions for job failures that the user can fix."""


class CellarworkError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingInputError(CellarworkError):
    """An input path does not exist or contains no files."""


class MissingColumnsError(CellarworkError):
    """A table is missing required columns."""


class MissingStateError(CellarworkError):
    """The saved state in a directory is missing or incomplete."""


class TooLargeError(CellarworkError):
    """Data that must fit in a single process's memory exceeds its size limit."""


class SettingError(CellarworkError):
    """A session setting or job parameter is missing or invalid."""


class NotConvergedError(CellarworkError):
    """An iterative fit or search hit its iteration limit before reaching the required accuracy."""
