"""Data sources and sinks: the feed service, the lake, its catalog and the warehouse."""
