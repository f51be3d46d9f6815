"""Column expressions shared by every operator. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
