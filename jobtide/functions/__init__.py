"""Column expressions for the text, identifiers, dates and locations in job adverts."""
