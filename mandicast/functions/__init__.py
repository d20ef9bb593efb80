"""Column expressions shared by the jobs. All use built-in Spark functions that run in the JVM."""
