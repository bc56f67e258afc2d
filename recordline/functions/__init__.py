"""Column expressions: payload parsing, text rules, routing."""
