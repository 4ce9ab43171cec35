"""Column expressions shared by the loaders and the analyses (all JVM-side)."""
