"""Readers for input tables and files, and fault-tolerant writers for results."""
