"""Column expressions shared by the jobs. All use Spark built-in functions and run in the JVM."""
