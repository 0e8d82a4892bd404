"""Exceptions raised by nearpass jobs."""

from collections.abc import Iterable


class NearpassError(Exception):
    """Base class for errors in a job's input, output or configuration."""


class NoInputError(NearpassError):
    """Raised when no input data is found for a path, date or marker."""


class IncompleteOutputError(NearpassError):
    """Raised when persisted output is incomplete or does not match the rows that were written."""


class MissingColumnsError(NearpassError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")
