"""Sinks: appends, stamped appends, versioned upserts and the star-schema publication."""
