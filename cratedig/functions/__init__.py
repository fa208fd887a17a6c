"""Column-level helpers: JSON reads, outcome labels, dates, times, refs and text."""
