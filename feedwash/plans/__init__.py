"""Cleaning specifications and whole jobs built from the operators."""
