"""Mobility analysis below city level: tracks, stay points, encounters, neighbours and maps."""
