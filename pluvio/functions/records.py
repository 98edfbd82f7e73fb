"""Parsing of raw record bodies and weather-API answers.

Bodies are parsed once into a VARIANT (``try_parse_json``), which keeps the
difference between a missing field, an explicit JSON null, a value of the
wrong type and text that is not JSON at all.  ``from_json`` with a struct
schema turns all four into the same null, which would record a broken
answer as dry weather.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio.functions.columns import col_, fits_amount

# Text format of the current record shape's event time.
RECORD_TS_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

# Variant type names that count as JSON numbers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


def parse_body(body: Column | str) -> Column:
    """Body text as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(col_(body))


def field(v: Column, path: str) -> Column:
    """A field of a parsed body, still as VARIANT (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT value (``OBJECT<...>``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object; false for other JSON or none."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    """True when a VARIANT value is a JSON number (integer or fractional)."""
    k = kind(v)
    return F.coalesce(
        k.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | k.startswith("DECIMAL"), F.lit(False)
    )


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null; false when absent or any other value."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_double(v: Column) -> Column:
    """A numeric VARIANT as a double, null for anything that is not a number."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def landed_fields(v: Column) -> dict[str, Column]:
    """Columns of one landed raw record, either shape, from its parsed body ``v``.

    - ``parsed``: the body is a JSON object.
    - ``city``: its ``"city"`` string, as written.
    - ``record_ts``: the ``"record_ts"`` text read as an instant, or else the
      ``"timestamp"`` epoch seconds of the legacy shape.
    - ``rainfall_mm``: the ``"rainfall_mm"`` number, null when absent, null
      or not a number.
    - ``shape``: ``legacy`` when ``"timestamp"`` is present, else ``current``.

    ``v`` is a column holding ``parse_body(body)``, selected in a projection
    of its own (see :func:`with_parsed`) so that the text is parsed once and
    every field reads the same value.  Fields of a body that is not an
    object come out null on their own.
    """
    parsed = is_object(v)
    city_v = field(v, "$.city")
    ts_text = F.try_variant_get(v, "$.record_ts", "string")
    epoch_v = field(v, "$.timestamp")
    epoch = F.when(is_number(epoch_v), F.try_variant_get(epoch_v, "$", "bigint"))
    record_ts = F.coalesce(
        F.try_to_timestamp(ts_text, F.lit(RECORD_TS_FORMAT)), F.timestamp_seconds(epoch)
    )
    shape = F.when(parsed, F.when(epoch_v.isNotNull(), F.lit("legacy")).otherwise(F.lit("current")))
    city = F.when(kind(city_v) == "STRING", F.try_variant_get(city_v, "$", "string"))
    return {
        "parsed": parsed,
        "shape": shape,
        "city": city,
        "record_ts": record_ts,
        "rainfall_mm": as_double(field(v, "$.rainfall_mm")),
    }


PARSED_BODY = "_parsed_body"


def with_parsed(df, body: str = "body"):
    """``df`` plus the body parsed once into a VARIANT column ``_parsed_body``.

    The optimizer does not inline an expensive expression that later
    expressions reference many times, so the parse stays in this projection
    and each field extraction reads its result.
    """
    return df.withColumn(PARSED_BODY, parse_body(body))


def landed_reason(
    parsed: Column | str,
    city: Column | str,
    record_ts: Column | str,
    rainfall_mm: Column | str,
    max_city_length: int = 64,
) -> Column:
    """First reason a parsed landed record cannot enter the readings table.

    Null when the record is good.  Range rules (0-500 mm, dates) are not
    schema constraints and are checked after loading.
    """
    parsed, city, record_ts, rain = map(col_, (parsed, city, record_ts, rainfall_mm))
    return (
        F.when(~parsed, F.lit("not_json"))
        .when(city.isNull(), F.lit("null_city"))
        .when(record_ts.isNull(), F.lit("null_time"))
        .when(rain.isNull(), F.lit("null_rainfall"))
        .when(F.char_length(city) > max_city_length, F.lit("city_too_long"))
        .when(~fits_amount(rain), F.lit("overflow"))
    )


def observation_fields(v: Column) -> dict[str, Column]:
    """Fields of a weather-API answer used by the loader, from its parsed body ``v``.

    - ``is_object``, ``has_dt``: the body is a JSON object with a ``"dt"``.
    - ``dt``: observation epoch seconds.
    - ``rain_null``: ``"rain"`` is an explicit null.
    - ``rain_1h_present``: ``"rain"`` holds a ``"1h"`` key (any value).
    - ``rain_1h``: that value when it is a number, else null.
    """
    obj = is_object(v)
    dt_v = field(v, "$.dt")
    rain_v = field(v, "$.rain")
    h_v = field(v, "$.rain['1h']")
    return {
        "is_object": obj,
        "has_dt": obj & dt_v.isNotNull() & ~is_json_null(dt_v),
        "dt": F.when(is_number(dt_v), F.try_variant_get(dt_v, "$", "bigint")),
        "rain_null": is_json_null(rain_v),
        "rain_1h_present": h_v.isNotNull(),
        "rain_1h": as_double(h_v),
    }
