"""Structured Streaming: running order, item, payment and centroid reports,
item de-duplication and distances, late-order alerts; exactly-once sinks and
resumable runs over stored tables."""
