"""Batch jobs that load, rebuild and maintain the stored layers."""
