"""Column expressions built as Spark SQL strings.

Feature tables have hundreds of columns. A SQL string reaches the JVM in a single call, whereas building
the same expression from ``Column`` objects takes dozens.
"""
