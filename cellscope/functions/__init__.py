"""Column expressions: the number rule, text tests, payload codecs and time parts."""
