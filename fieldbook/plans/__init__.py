"""Whole jobs and the named result sets built from the stored tables."""
