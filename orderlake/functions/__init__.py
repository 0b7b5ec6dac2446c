"""Column expressions: string parsing, business rules and shared aggregates."""
