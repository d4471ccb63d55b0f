"""Table and CSV readers, and output sinks."""
