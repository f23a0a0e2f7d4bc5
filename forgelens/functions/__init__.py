"""Column expressions shared by the operators, jobs and reports."""
