"""Hadoop file system utilities and scratch storage for intermediate results."""
