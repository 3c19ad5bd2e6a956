"""Readers for the input tables and files."""
