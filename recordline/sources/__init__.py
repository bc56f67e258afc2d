"""Readers for the message log, its catalog, pending records and archives."""

from recordline.sources.messages import (
    kafka_stream,
    message_log,
    message_stream,
    zone_messages,
)
from recordline.sources.tables import read_table

__all__ = ["kafka_stream", "message_log", "message_stream", "read_table", "zone_messages"]
