"""Column functions: every one returns a Spark Column expression (JVM side, codegen friendly)."""
