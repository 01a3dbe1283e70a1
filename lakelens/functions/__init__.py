"""Column expressions for text, dates, records and geography."""
