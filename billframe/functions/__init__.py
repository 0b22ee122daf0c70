"""Column-level helpers shared by the operators: text, numerals, dates, money."""
