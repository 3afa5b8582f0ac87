"""Column expressions for cleaning and typing export text."""
