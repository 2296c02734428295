"""Column expressions: UTC calendar fields, regime flags and error measures.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation, and none depends on the session time zone.
"""
