"""Readers for the input tables and incoming files, and the store for job outputs."""
