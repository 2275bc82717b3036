"""End-to-end batch jobs composed from sources, operators and sinks."""
