"""Column expressions shared by the operators: parsing, guarded arithmetic, display text."""
