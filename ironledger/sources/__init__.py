"""Readers for landed section tables, raw export files, lookups and sinks."""
