"""Column expressions; all run in the JVM, none is a Python UDF."""
