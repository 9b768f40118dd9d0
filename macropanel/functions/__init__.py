"""Column expressions that use only Spark built-in functions, so they all run inside the JVM."""
