"""Column expressions shared by all operators. All run in the JVM, with no Python UDFs."""
