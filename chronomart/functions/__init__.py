"""Column expressions for times, money and text."""
