"""Domain-specific column expressions for air traffic statistics. All of them run natively in the JVM."""
