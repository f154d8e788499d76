"""Decoders for JSON messages: payment (tour) events and vehicle pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON fields of a payment message; event_date is epoch milliseconds, location is [lon, lat].
PAYMENT_JSON_SCHEMA = (
    "id bigint, event_date bigint, tour_value double, id_driver bigint, id_passenger bigint, location array<double>"
)
PAYMENT_FIELDS = ["id", "event_date", "tour_value", "id_driver", "id_passenger", "location"]
# Fields a complete payment event must carry (location is optional).
COMPLETE_FIELDS = ["id", "event_time", "tour_value", "id_driver", "id_passenger"]

# JSON fields of a vehicle ping; latitude and longitude must be numbers, datetime is text.
PING_JSON_SCHEMA = "latitude double, longitude double, datetime string, vehicle_id string"
PING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


# Event times are years 1 to 9999, the range of a timestamp.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def with_object(messages: DataFrame, value: str, schema: str) -> DataFrame:
    """Add ``e``, the fields of a message that is exactly one JSON object; NULL for any other text.

    The message is read as the first of two entries of an array: text after the object spoils the second one, whose field
    ``_end`` no message may hold. A one-row generator holds the result, so that a message is parsed once however many of its fields a filter asks for.
    """
    entries = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":true}]')), f"array<struct<{schema},_end:boolean>>",
                          {"allowNonNumericNumbers": "false"})
    whole = (F.size("_entries") == 2) & F.get("_entries", F.lit(1))["_end"] & ~F.contains(F.col(value), F.lit('"_end"'))
    parsed = messages.select("*", F.explode(F.array(entries)).alias("_entries"))
    return parsed.withColumn("e", F.when(whole, F.get("_entries", F.lit(0)))).drop("_entries")


def decode_payments(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """Parse each message as one JSON object into typed, flat columns.

    A missing, null or wrongly typed field becomes NULL; an empty or malformed
    message gives NULL in every field. Nothing is dropped. ``event_time`` is
    the instant of the epoch-millisecond ``event_date``, NULL outside the
    years 1 to 9999.
    """
    at = F.col("e.event_date")
    return with_object(messages, value, PAYMENT_JSON_SCHEMA).select(
        *[c for c in keep if c in messages.columns], "e.id", "e.event_date",
        F.timestamp_millis(F.when(at.between(FIRST_MILLIS, LAST_MILLIS), at)).alias("event_time"),
        "e.tour_value", "e.id_driver", "e.id_passenger", "e.location")


def has_all(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_complete() -> Column:
    """A complete payment event: id, time, value, driver and passenger all present."""
    return has_all(*COMPLETE_FIELDS)


VALIDITY_RULES: dict[str, tuple[str, ...]] = {
    "has_id": ("id",),
    "has_event_date": ("event_time",),
    "complete": tuple(COMPLETE_FIELDS),
}


def complete_events(events: DataFrame) -> DataFrame:
    return events.where(is_complete())


def decode_pings(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Parse vehicle ping JSON; rows keep ``offset`` and the raw ``datetime`` text.

    latitude and longitude must be JSON numbers and datetime must match
    ``yyyy-MM-dd HH:mm:ss``; anything else gives NULL. Nothing is dropped here.
    """
    return with_object(messages, value, PING_JSON_SCHEMA).select(
        *[c for c in keep if c in messages.columns], "e.vehicle_id", "e.latitude", "e.longitude", "e.datetime",
        F.try_to_timestamp("e.datetime", F.lit(PING_TIME_FORMAT)).alias("ping_time"))
