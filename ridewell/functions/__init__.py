"""Column expressions shared by models, reports and checks."""
