"""Table and report writers, and shared scratch storage."""
