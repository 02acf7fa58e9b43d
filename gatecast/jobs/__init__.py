"""End-to-end batch jobs that write their results to caller-supplied paths."""
