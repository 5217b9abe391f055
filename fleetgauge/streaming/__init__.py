"""Structured Streaming jobs that incrementally update stored tables.

Messages can arrive weeks late or be redelivered at any time, and none may be dropped, so no job sets a
watermark. Every sink is idempotent. Results do not depend on arrival order, batch size or restarts.
"""
