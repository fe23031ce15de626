"""Column expressions built only from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF."""
