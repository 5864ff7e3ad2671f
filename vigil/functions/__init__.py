"""Column expressions: device catalogue, outcome checks and alert fields."""
