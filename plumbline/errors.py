"""Exceptions that abort a job."""


class PlumblineError(Exception):
    """Base class of all errors raised by this library."""


class SettingsError(PlumblineError):
    """A setting is missing, unknown or out of range."""


class DataError(PlumblineError):
    """The input is invalid: columns are missing, a validation rule failed, or counts do not match."""


class TooFewRowsError(DataError):
    """There are not enough usable rows to fit a model."""

    def __init__(
        self, message: str = "Training takes at least two usable rows."
    ) -> None:
        super().__init__(message)


class ArtifactError(PlumblineError):
    """A saved table, record or model is missing, unreadable or incomplete."""
