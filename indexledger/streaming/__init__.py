"""Structured Streaming jobs that keep stores and tables up to date as files arrive.

Collector data can arrive days late, so no stream uses a watermark or drops rows. Each checkpoints
to a `StreamSettings.state` folder, and results do not depend on ordering, batching or restarts.
"""
