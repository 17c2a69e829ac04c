"""Column-level rules shared by the operators: time, text and number handling."""
