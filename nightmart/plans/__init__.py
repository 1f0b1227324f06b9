"""Batch jobs that read a source and update warehouse tables."""
