"""Readers for the raw inputs and writers for results and quarantines."""
