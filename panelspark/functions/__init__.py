"""Column expressions shared by the operators: calendar features and statistics."""
