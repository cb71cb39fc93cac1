"""Readers and writers for text formats, quarantine directories and updatable tables."""
