"""Column expressions: text, dates, JSON, XML and form encoding."""
