"""Readers for the log tables and writers for the produced tables."""

from relayflow.sources.tables import read_frames, read_inbound, read_outbox, read_relays, read_table

__all__ = ["read_frames", "read_inbound", "read_outbox", "read_relays", "read_table"]
