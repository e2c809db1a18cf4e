"""Column expressions: wire formats, UTC time, geometry and climate formulas."""
