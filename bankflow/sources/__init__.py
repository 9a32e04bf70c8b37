"""Readers and writers for the delivered feeds and the stored layer tables."""
