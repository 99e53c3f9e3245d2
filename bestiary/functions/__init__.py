"""Shared column expressions for metrics, text parsing and date arithmetic."""
