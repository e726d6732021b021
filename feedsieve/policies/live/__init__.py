"""Streaming jobs.

Each ``start_*`` function takes streams from any source and continuously updates an output. The
corresponding ``stream_*`` job replays the stored feeds through it, including a stop and restart,
and returns the final output. Records can arrive months late, so these jobs do not use watermarks.
"""
