"""Column expressions that use only built-in Spark functions, so all row processing stays in the JVM."""
