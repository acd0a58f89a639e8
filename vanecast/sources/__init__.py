"""Data sources and sinks: tables, raw objects, API payloads, grids and topics."""
