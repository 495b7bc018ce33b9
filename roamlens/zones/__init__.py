"""Activity per zone: counts, trends, audiences and compact summaries."""
