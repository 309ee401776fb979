"""Scans, landing-file readers and sinks."""
