"""Reusable DataFrame operators: pairing, chunked running scans, positions, graphs."""
