"""Column expressions: casts, digit extraction, priority coalescing, statement splitting."""
