"""Spark jobs that turn a social network's geo-tagged events into user, zone and friend marts."""

__version__ = "0.1.0"
