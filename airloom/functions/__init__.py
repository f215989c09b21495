"""Column expressions that use only built-in Spark functions, which run in the JVM."""
