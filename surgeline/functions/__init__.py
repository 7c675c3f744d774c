"""Column-level functions: event-time parsing, JSON codecs, text rendering."""
