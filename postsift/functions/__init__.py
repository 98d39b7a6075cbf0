"""Column expressions: pure, row-local, built from Spark's own functions.

Everything here returns a ``Column`` and stays inside the JVM, so it runs in
whole-stage codegen (or, for higher-order array functions, in interpreted JVM
code) on batch and streaming DataFrames alike.
"""
