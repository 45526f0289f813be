"""Column expressions shared by the operators: JSON field rules, tokens, bands, time."""
