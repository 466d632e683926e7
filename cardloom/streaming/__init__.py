"""Streaming jobs that incrementally update tables as Parquet files arrive.

Each run processes the files added since the last run with the same ``output``, then stops. Late data is
never dropped, and processing is exactly-once even if a run is interrupted: the stream replays the
uncommitted batch from its checkpoint, and the target table applies each batch ID only once.
"""
