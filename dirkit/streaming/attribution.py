"""Request attribution as a stream: every request of the log, labeled with
who made it, appended once per seq however often it is delivered.

Deduplication uses the stream's state store keyed by ``seq`` (exact, no
watermark: a redelivery may come at any time, so no key is ever forgotten);
labels come from a stream-static join with the stored sessions and users and
each request's own ``ts``, so late rows are labeled as of their own time.
The file sink and the checkpoint make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dirkit.operators.changes import attribute_requests


def labeled_stream(requests_stream: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """The streaming frame of (seq, session_user_id, label), one row per seq."""
    unique = requests_stream.dropDuplicates(["seq"])
    return attribute_requests(unique, sessions, users)


def start_request_attribution(requests_stream: DataFrame, sessions: DataFrame, users: DataFrame,
                              out_dir: str, checkpoint_dir: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append labeled requests to Parquet files under ``out_dir``."""
    writer = (labeled_stream(requests_stream, sessions, users).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
