"""Column expressions: each takes and returns ``pyspark.sql.Column`` values and runs JVM-side."""
