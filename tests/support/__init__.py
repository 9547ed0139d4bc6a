"""Shared test data, comparison helpers and brute-force reference implementations."""
