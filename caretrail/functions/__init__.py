"""Column expressions shared by the operators: time text, ages, brackets, JSON and rounding."""
