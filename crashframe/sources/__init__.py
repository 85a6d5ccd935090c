"""Readers and writers: table loading, CSV extracts, result sinks, merges."""
