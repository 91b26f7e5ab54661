"""Readers for the input tables and formats, and the tables maintained by the jobs."""
