"""Column expressions for dates, exact money arithmetic, ids and JSON. All run in the JVM."""
