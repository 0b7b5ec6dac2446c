"""Spark jobs that turn raw retail files into tables, reports and a large-order classifier."""

__version__ = "0.1.0"
