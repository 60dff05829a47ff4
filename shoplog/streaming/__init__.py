"""Structured Streaming jobs that keep the shop's stores current.

All of them are stateless micro-batch pipelines (``foreachBatch``) over a
checkpointed file source: state lives in partitioned tables in shared storage,
never in executor memory, so there is no watermark and no lateness limit.
Every table a batch writes is sub-partitioned by its batch id and written with
dynamic partition overwrite, so a replayed batch replaces its own output and
restarts never write a row twice."""
