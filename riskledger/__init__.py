"""Delinquency risk for credit accounts on Spark: event ledger, features, model and monitoring."""

__version__ = "0.1.0"
