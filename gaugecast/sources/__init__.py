"""Readers and writers for input tables, block directories, JSON dumps and job output tables."""
