"""Readers and writers for topic archives, live topics and text corpora."""
