"""DataFrame -> DataFrame operators: words, records, joins, files, sketches, graphs
and user code."""
