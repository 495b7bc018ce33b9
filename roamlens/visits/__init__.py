"""User location analytics: current city, home city and travel history.

A user's events are ordered by timestamp, then by zone ID. Cities are compared by name, so zones
that share a name are treated as the same city.
"""
