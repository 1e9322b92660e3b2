"""DataFrame-to-DataFrame operators: windows, rankings, joins, sketches, search and state."""
