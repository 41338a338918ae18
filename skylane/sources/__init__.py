"""Readers for the tracker's tables and message feeds."""
