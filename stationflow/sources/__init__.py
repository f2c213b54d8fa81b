"""Readers for the event log, trip CSV lines and the key-value view store."""
