"""Scheduled jobs that write marts: full refresh, daily updates, backfills and rezoning."""
