"""Structured Streaming jobs: silver kept current from the sales stream, delay
alerts, daily channel revenue with late routing, current stock, and web events.

Each stream keeps its progress and state in a checkpoint folder, so a stopped
job restarts where it left off. Sinks append one folder per micro-batch
attempt and readers reduce with an order-independent maximum, so a replayed
batch changes nothing.
"""
