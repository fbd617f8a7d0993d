"""Readers that parse landing tables and raw payloads (CSV, JSON, HTML) into typed rows."""
