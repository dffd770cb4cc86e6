"""Sinks: versioned article tables and bulk-export files."""
