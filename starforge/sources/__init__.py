"""Readers: stored tables, landing-folder listings and trip CSV files."""
