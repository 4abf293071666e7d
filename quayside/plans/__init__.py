"""End-to-end batch jobs that read, apply the operators and write. Each is safe to rerun after a failure."""
