"""Column expressions shared by the jobs; all are built from Spark SQL
functions so they run inside whole-stage code generation."""
