"""Structured Streaming jobs that keep tables up to date from topics.

Results depend only on the messages, not on batch boundaries, delivery order, redelivery or restarts.
A job's checkpoint and its tables must be kept or replaced together.
"""
