"""Audits for issues that data tests can miss: unsafe joins, source file anomalies and billing errors."""
