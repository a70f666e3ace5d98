"""Whole jobs: each reads the tables it needs from a folder and runs one operator chain."""
