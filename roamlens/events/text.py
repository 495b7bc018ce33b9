"""Parse typed events from a source that delivers some ids and both timestamps as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from roamlens.functions.parsing import has_text, parse_id, parse_utc_time

_PARSERS = {
    "datetime": parse_utc_time,
    "message_ts": parse_utc_time,
    "reaction_from": parse_id,
    "user": parse_id,
}


def normalize(text_events: DataFrame) -> DataFrame:
    """Parse the string fields of the event struct, listing those that fail to parse in `faults`.

    Never drops rows or raises on bad values. Null or blank strings become null and are not errors.
    Once written to date partitions, the result can be read like any other events table.
    """
    parsed_event = col("event")
    for name, parse in _PARSERS.items():
        parsed_event = parsed_event.withField(name, parse(f"event.{name}"))
    parse_errors = [
        when(has_text(f"text.{name}") & col(f"event.{name}").isNull(), name)
        for name in _PARSERS
    ]
    return (
        text_events.withColumns({"text": col("event"), "event": parsed_event})
        .withColumn("faults", array_compact(array(*parse_errors)))
        .drop("text")
    )
