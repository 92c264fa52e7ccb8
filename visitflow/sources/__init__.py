"""Readers for the input tables and the text layouts the jobs exchange."""
