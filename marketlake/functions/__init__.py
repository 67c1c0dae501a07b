"""Column expressions: text parsing and indicator formulas."""
