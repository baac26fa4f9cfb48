"""Readers for input tables and raw files, and idempotent storage for results."""
