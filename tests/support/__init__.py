"""Test data and independent, single-machine reference implementations."""
