"""Whole jobs: each reads the tables under a folder and returns (or writes) its result."""
