"""Structured Streaming jobs that incrementally update stored tables as files arrive.

The inventory and merge request jobs do not use a watermark: install times can be years old, records
and fetches can arrive weeks late, and no late data may be dropped. Their output is independent of
arrival order.
"""
