"""Column expressions shared by all jobs: money, time, event predicates and text parsing."""
