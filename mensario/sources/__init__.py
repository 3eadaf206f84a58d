"""Inputs: the portal catalog, source files in tables or folders, and persisted JSON state."""
