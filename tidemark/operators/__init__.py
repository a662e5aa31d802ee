"""DataFrame operators: scans, windows, rankings, joins, lateness, timers and patterns."""
