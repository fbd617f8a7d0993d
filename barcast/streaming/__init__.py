"""Structured Streaming jobs that keep the store and the forecasts up to date as files arrive."""
