"""Readers for every input the jobs take."""
