"""Incremental processing with Structured Streaming.

Every stream writes through ``foreachBatch``: each micro-batch is written as a
whole, replacing any earlier attempt of the same batch id, so a batch replayed
after a failure (the sink is at-least-once) changes nothing.  Progress lives in
the query's checkpoint folder, so a stopped job resumes where it left off.
Late corrections have no lateness limit: instead of a watermark, each batch
recomputes the snapshot dates (or hours) it touches from everything stored for
them, which also handles corrections that remove stations.
"""
