"""Data quality checks and audits for landing files and stored layers."""
