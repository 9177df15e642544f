"""Column expressions that parse and normalise log text.

Each function takes and returns Spark ``Column`` objects built only from
built-in functions, so parsing stays inside whole-stage code generation and
runs wherever the data is.
"""
