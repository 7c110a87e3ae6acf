"""Column expressions: time arithmetic, cleaning rules and clinical formulas."""
