"""Utilities for reading input tables and for storing and publishing results."""
