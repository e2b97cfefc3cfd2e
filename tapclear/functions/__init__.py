"""Column expressions used across the jobs: formats, money and references.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""
