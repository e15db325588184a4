"""Column expressions shared by the operators; all but the codec stay JVM-side."""
