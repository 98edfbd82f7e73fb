"""Column expressions: rounding, time buckets, formats and record parsing."""

from pluvio.functions.columns import (
    AMOUNT_LIMIT,
    AMOUNT_TYPE,
    amount_text,
    calendar,
    chart_ceiling,
    checked_amount,
    cycle_start,
    day_start,
    display_name,
    fits_amount,
    hour_start,
    instant,
    interval_end_hour,
    interval_start_hour,
    iso_z,
    offset_text,
    partition_of,
    round2_exact_binary,
    round2_half_away,
    run_name,
    to_amount,
    utc_day,
)
from pluvio.functions.records import (
    PARSED_BODY,
    landed_fields,
    landed_reason,
    observation_fields,
    with_parsed,
)

__all__ = [
    "PARSED_BODY",
    "with_parsed",
    "AMOUNT_LIMIT",
    "AMOUNT_TYPE",
    "amount_text",
    "calendar",
    "chart_ceiling",
    "checked_amount",
    "cycle_start",
    "day_start",
    "display_name",
    "fits_amount",
    "hour_start",
    "instant",
    "interval_end_hour",
    "interval_start_hour",
    "iso_z",
    "landed_fields",
    "landed_reason",
    "observation_fields",
    "offset_text",
    "partition_of",
    "round2_exact_binary",
    "round2_half_away",
    "run_name",
    "to_amount",
    "utc_day",
]
