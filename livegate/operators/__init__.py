"""DataFrame -> DataFrame operators: the event path, batches and the configuration."""
