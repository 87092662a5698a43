"""End-to-end batch jobs that combine operators and write their results."""
