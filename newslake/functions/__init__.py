"""Column expressions: identity, text, dates, tags and sentiment rules."""
