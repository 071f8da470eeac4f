"""Readers for the raw inputs: ridership rows and lines, coordinate uploads."""
