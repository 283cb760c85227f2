"""Sources: topic dumps and streams of message records, and the config table."""
