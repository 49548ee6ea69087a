"""Whole jobs: read the tables of a folder, run operators, return or write results."""
