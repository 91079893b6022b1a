"""Column expressions: time parsing, vector arithmetic, priority rules, text checks."""
