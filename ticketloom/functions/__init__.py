"""Column expressions for dates and times, parsing user-entered values and formatting text."""
