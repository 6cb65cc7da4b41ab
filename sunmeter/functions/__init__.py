"""Column expressions for header repair, time parsing and cell values.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""
