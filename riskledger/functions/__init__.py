"""Column expression builders that take and return Spark SQL strings, evaluated in the JVM.

Composing strings is cheap, whereas every ``Column`` operation makes about a dozen JVM calls, which
adds up to seconds for a plan as wide as the feature matrix.
"""
