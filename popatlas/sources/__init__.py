"""Readers for the input tables and extracts, and storage for job output."""
