"""SQL expression builders shared by the operators.

They take and return Spark SQL strings. Building a wide plan from strings takes one JVM call per column
rather than a dozen per operator, which saves seconds on every query.
"""
