"""Column expressions shared by every job (pure, JVM-side, codegen-friendly)."""
