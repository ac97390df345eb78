"""Column expressions used by the operators: cells, dates, text and feed JSON."""
