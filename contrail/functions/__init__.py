"""Column expressions shared by operators, and their SQL-callable forms."""
