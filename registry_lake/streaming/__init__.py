"""Structured Streaming jobs that update tables incrementally as records arrive.

Registry files can arrive weeks late, so no job sets a watermark or drops late data. State for each company or
partner is stored in tables rather than executor memory, and is merged with logic that does not depend on
arrival order.
"""
