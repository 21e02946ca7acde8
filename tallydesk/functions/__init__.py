"""Column expressions shared across operators. All of them run in the JVM."""
