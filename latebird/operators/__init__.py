"""Generic DataFrame operators, parameterized by column name, with no flight-specific logic."""
