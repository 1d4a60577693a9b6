"""Shared utilities for corpus operators: row handling, tiled comparisons, connected components."""
