"""Batch jobs that read and write data directories."""
