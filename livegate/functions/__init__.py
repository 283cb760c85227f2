"""Built-in column expressions used by the operators: JSON payloads, timestamps, rendering."""
