"""Column expressions shared across jobs for consistent results. All of them run in the JVM."""
