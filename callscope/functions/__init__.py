"""Column expressions shared by the operators; all are built-in, JVM-side Spark expressions."""
