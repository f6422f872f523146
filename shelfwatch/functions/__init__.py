"""Column expressions: ISO weeks, URL rules and the parsing of scraped text."""
