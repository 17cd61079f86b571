"""Readers: raw files and stored tables to typed DataFrames."""
