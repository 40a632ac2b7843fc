"""Column expressions shared by the warehouse jobs (all JVM-side built-ins)."""
