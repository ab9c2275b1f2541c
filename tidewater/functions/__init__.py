"""Column expressions shared by the operators: parsing, time, text and report lines."""
