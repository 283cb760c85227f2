"""livegate: gate multi-customer JSON event streams by a customer configuration kept live.

The package keeps a customer configuration table current from change
notifications, admits only the events of configured customers, validates and
normalizes them, reports per-batch and per-customer counts, and writes the results
onward.  Every step is a DataFrame operation that works both in batch jobs and
inside Structured Streaming micro-batches.
"""
