"""Explicit schemas for the input tables. Schema inference is never used."""

_EVENT_ROW = "event_type string, lat double, lon double, event struct<{fields}>, folder_date date"

EVENTS = _EVENT_ROW.format(fields="""
        message_from: bigint, message_to: bigint, message_ts: timestamp_ntz,
        user: bigint, datetime: timestamp_ntz, reaction_from: bigint,
        subscription_channel: bigint, message_id: bigint, message: string, reaction_type: string
    """)

TEXT_EVENTS = _EVENT_ROW.format(fields="""
        message_from: bigint, message_to: bigint, message_ts: string,
        user: string, datetime: string, reaction_from: string, subscription_channel: bigint
    """)

ACCOUNT_REVIEWS = "user_id bigint, is_automated boolean, review_date date"

CITIES = "id string, city string, lat string, lng string"

LOCALITIES = "locality_id bigint, locality string, lat string, lng string"

TIME_ZONES = "tz_name string"
