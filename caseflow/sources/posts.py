"""Turning raw post-topic records into typed posts.

A record is identified by (msg_partition, msg_offset). Re-delivered copies
of a record are identical and count once; producer retries repeat a payload
under a new offset and are separate messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.payload import parsed_payload, payload_reason, payload_types, post_fields

MESSAGE_KEY = ["msg_partition", "msg_offset"]
POST_COLUMNS = ["msg_partition", "msg_offset", "ts", "msg_key", "text", "country_code"]
QUARANTINE_COLUMNS = ["msg_partition", "msg_offset", "ts", "payload", "reason"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Classify each record's payload, row by row (usable on streams).

    Adds ``text``, ``country_code`` and ``reason`` (NULL for a valid post).
    The payload is kept only on invalid records, so later shuffles do not
    carry the JSON of valid posts. Each step is its own projection, so every
    payload is parsed once and each derived value computed once.
    """
    parsed = messages.select(
        "msg_partition", "msg_offset", "ts", "msg_key", "payload",
        parsed_payload("payload").alias("_parsed"))
    typed = parsed.select("*", *[c.alias(n) for n, c in payload_types("_parsed").items()])
    fields = post_fields("payload", "_parsed", "text_type")
    classified = typed.select(
        "msg_partition", "msg_offset", "ts", "msg_key", "payload",
        fields["text"].alias("_text"), fields["country_code"].alias("_code"),
        payload_reason("payload", "_parsed", "text_type", "place_type").alias("reason"))
    valid = F.col("reason").isNull()
    # The classification leaves through a generator: a filter on its result
    # (valid posts, or invalid ones) then stays above it, instead of being
    # pushed below the projections, which would parse every payload twice.
    result = F.struct(
        F.when(valid, F.col("_text")).alias("text"),
        F.when(valid, F.col("_code")).alias("country_code"),
        F.col("reason").alias("reason"),
        F.when(~valid, F.col("payload")).alias("payload"))
    return classified.select(
        "msg_partition", "msg_offset", "ts", "msg_key", F.inline(F.array(result)))


CLASSIFIED_COLUMNS = ["ts", "msg_key", "text", "country_code", "reason", "payload"]


def _distinct(classified: DataFrame, columns: list[str]) -> DataFrame:
    # Copies of a record are identical, so a whole-row distinct over the key
    # and any of its fields keeps exactly one row per (msg_partition,
    # msg_offset). It runs as a hash aggregation with map-side
    # pre-aggregation, and only the requested fields are shuffled.
    return classified.select(*MESSAGE_KEY, *columns).distinct()


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct record, classified: one row per (msg_partition, msg_offset).

    ``columns`` picks which of ``ts``, ``msg_key``, ``text``,
    ``country_code``, ``reason`` and ``payload`` to keep (default: all).
    """
    return _distinct(parse_messages(messages), columns or CLASSIFIED_COLUMNS)


def distinct_posts(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Posts: one row per distinct record with a valid payload.

    ``columns`` picks which of ``ts``, ``msg_key``, ``text`` and
    ``country_code`` to keep (default: all).
    """
    valid = parse_messages(messages).where(F.col("reason").isNull())
    return _distinct(valid, columns or POST_COLUMNS[2:])


def valid_posts(classified: DataFrame) -> DataFrame:
    """Posts: the classified records whose payload is valid."""
    return classified.where(F.col("reason").isNull()).select(*POST_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """The classified records whose payload is invalid, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
