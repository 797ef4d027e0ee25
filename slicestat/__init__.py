"""slicestat: windowed statistics over network-slice telemetry, built on Spark.

Raw broker messages (JSON payloads) are decoded into validated slice records,
grouped by slice (snssai_sst, snssai_sd, dnn, event) and event-time window,
and summarised as mean, min, max, standard deviation and count per metric.
Empty windows can be skipped or zero-filled, silent groups expire after a TTL,
and a field policy can block, drop, hash or redact values before publication.
The same DataFrame operators serve batch jobs and Structured Streaming.
"""

from slicestat.operators.windows import WindowSpec

__all__ = ["WindowSpec"]
