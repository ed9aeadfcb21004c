"""Exceptions raised when a job's input data fails validation."""

from collections.abc import Sequence


class DataError(ValueError):
    """Base class for non-retryable errors caused by a job's input data."""


class InvalidHeaderError(DataError):
    """A CSV header does not name the required columns."""


class MalformedLineError(DataError):
    """Raised in strict mode when a line cannot be parsed as a rating."""


class InvalidRowError(DataError):
    """Raised in strict mode when a row is not a valid training example."""


class TooFewRowsError(DataError):
    """There are not enough valid rows to fit or validate a model."""


class DataLeakageError(DataError):
    """Two datasets that must be disjoint share a key."""


class InvalidMessageError(DataError):
    """A strict-mode stream received an invalid message. ``address`` is its 'shard:message id'."""

    def __init__(self, address: str, reason: str, bad_fields: Sequence[str]):
        super().__init__(
            " ".join([f"message {address} is invalid: {reason}", *bad_fields])
        )
        self.address = address
