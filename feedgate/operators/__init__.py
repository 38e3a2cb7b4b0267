"""Generic DataFrame operators, parameterized by column names, keys and rules."""
