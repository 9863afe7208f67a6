"""Decoding of telemetry message payloads as Spark column expressions.

A payload is UTF-8 JSON such as
``{"Vehicle_ID": "CAR_1234", "Highway_ID": "Ring_7", "Speed_KMH": 85, "Timestamp": "2026-05-04 06:00:00"}``.
Bytes are decoded with invalid sequences replaced by U+FFFD, parsed once into a
VARIANT, and each field is taken only when its JSON type is the expected one, so a
speed sent as ``"85"`` or ``85.5`` does not silently turn into a number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def payload_text(value: Column | str) -> Column:
    """Binary payload as text, invalid UTF-8 replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.call_function("make_valid_utf8", v.cast("string"))


def utc_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC, whatever the session time zone; else null.

    The text gets an explicit ``Z`` zone and goes through Spark's timestamp cast, which
    also rejects impossible dates such as February 30.
    """
    return F.when(text.rlike(TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))


#: Follows the payload when it is parsed. It differs in every process, so no payload can hold it.
_END = uuid.uuid4().hex


def parse(text: Column) -> Column:
    """A payload's text as the first item of a VARIANT array, or null.

    Spark's parser stops after the first value. So the text is followed by a second item, which
    only comes second if the text is one JSON value and nothing else.
    """
    return F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


KEYS = ("Vehicle_ID", "Highway_ID", "Speed_KMH", "Timestamp")


def is_object(text: Column, parsed: Column) -> Column:
    """Whether the parsed text is one JSON object."""
    alone = F.call_function("try_variant_get", parsed, F.lit("$[1]"), F.lit("string")) == _END
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & alone, F.lit(False))


def members(parse_ok: Column, parsed: Column) -> dict[str, Column]:
    """The raw VARIANT member of each payload key (null when absent)."""
    return {f"_{k}": F.when(parse_ok, F.call_function("variant_get", parsed, F.lit(f"$[0].{k}"))) for k in KEYS}


def typed_fields() -> dict[str, Column]:
    """Typed fields from the members produced by :func:`members`.

    * ``Vehicle_ID``, ``Highway_ID``: the JSON string, else null.
    * ``Speed_KMH``: the JSON integer (no fraction or exponent) as an int, else null.
    * ``speed``: any JSON number as a double, else null.
    * ``event_time``: ``Timestamp`` when it is ``yyyy-MM-dd HH:mm:ss`` text, as UTC.
    """

    def kind(k: str) -> Column:
        return F.call_function("schema_of_variant", F.col(f"_{k}"))

    def cast(k: str, sql_type: str) -> Column:
        return F.col(f"_{k}").try_cast(sql_type)

    def text_of(k: str) -> Column:
        return F.when(kind(k) == "STRING", cast(k, "string"))

    speed_kind = kind("Speed_KMH")
    return {
        "Vehicle_ID": text_of("Vehicle_ID"),
        "Highway_ID": text_of("Highway_ID"),
        "Speed_KMH": F.when(speed_kind.isin(*INTEGER_TYPES), cast("Speed_KMH", "int")),
        "speed": F.when(
            speed_kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | speed_kind.startswith("DECIMAL"),
            cast("Speed_KMH", "double"),
        ),
        "event_time": utc_time(text_of("Timestamp")),
    }
