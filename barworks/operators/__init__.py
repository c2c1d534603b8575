"""DataFrame -> DataFrame operators: fill, clean, roll up, merge, metrics and reports."""
