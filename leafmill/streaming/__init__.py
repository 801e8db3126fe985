"""Incremental jobs built on Structured Streaming.

Each run processes the data that has arrived since the previous run and then returns. Progress is
checkpointed in the warehouse, so a restart neither loses nor duplicates input.
"""
