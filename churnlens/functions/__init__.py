"""Column expressions and small parameter helpers shared by the jobs."""
