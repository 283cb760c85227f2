"""Where rendered events go: one folder per micro-batch, or the console while debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame


def event_sink(
    rendered: DataFrame,
    batch_id: int,
    root: str,
    output_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write one micro-batch of rendered events to ``<root>/batch_id=<n>``.

    The folder is overwritten, so a batch replayed after a failure replaces its
    earlier output instead of adding to it; reading ``root`` gives every event once
    with its batch id as a partition column.  ``output_format="console"`` prints
    the batch instead, which repeats rows on a replay and is meant for debugging.
    """
    if output_format == "console":
        rendered.show(truncate=False)
        return
    writer = rendered.write.mode("overwrite").format(output_format).options(**(options or {}))
    writer.save(f"{root}/batch_id={batch_id}")
