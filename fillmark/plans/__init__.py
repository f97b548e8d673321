"""Analyses composed from the generic operators."""
