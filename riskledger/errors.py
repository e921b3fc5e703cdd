"""Exceptions for errors that the caller can fix by changing the input."""


class RiskLedgerError(Exception):
    """Base class for errors explicitly raised by this library."""


class InputError(RiskLedgerError):
    """A required table, file or column is missing or unreadable."""


class OutputError(RiskLedgerError):
    """An output path contains data that must not be overwritten."""


class SettingError(RiskLedgerError, ValueError):
    """A setting is out of range or conflicts with another."""


class ModelNotFoundError(RiskLedgerError):
    """The model directory does not contain a complete model."""


class TrainingError(RiskLedgerError):
    """The labelled data is insufficient to train a model."""
