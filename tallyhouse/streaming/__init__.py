"""Structured Streaming versions of staging and of the daily and hourly figures."""
