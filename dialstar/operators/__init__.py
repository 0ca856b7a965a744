"""Generic DataFrame operators that take column names and are independent of the telecom schema.

All are designed for skewed data, where a single key may account for a third of all rows.
"""
