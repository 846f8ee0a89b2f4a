"""Reading captured watch logs, decoding them, and storing the history tables."""
