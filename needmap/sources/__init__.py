"""Readers for the landed file formats and writers for all job outputs."""
