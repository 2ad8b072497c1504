"""Readers and writers for edge-list text, input tables and incrementally updated tables."""
