"""Column expressions shared by the jobs, all built from Spark built-ins so they stay inside
whole-stage code generation."""
