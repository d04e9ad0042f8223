"""Readers for the passenger tables and raw CSV exports."""
