"""Column expressions. They compile into the JVM plan and never start a job."""
