"""Clean raw events and assign them to zones. All other jobs build on this package."""
