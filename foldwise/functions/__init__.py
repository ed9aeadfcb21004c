"""Column expressions for strict number and JSON parsing and deterministic sampling."""
