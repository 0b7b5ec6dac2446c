"""Structured Streaming jobs over landed order lines and the order, customer and product feeds."""
