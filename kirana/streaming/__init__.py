"""Structured Streaming versions of the incremental jobs.

Each job reads one table as a stream of arriving Parquet files with the
table's fixed schema, keeps its progress and aggregation state in a checkpoint
folder, and writes through ``foreachBatch`` into a result table keyed by batch
id.  A batch that is retried after a restart overwrites its own output, so a
stop at any point neither loses nor double-counts a file.  Upserted results are
stored as one partition per batch and read back as the newest row per key.
"""

from kirana.streaming.jobs import (
    stream_backlog_flow_daily,
    stream_backlog_summary,
    stream_chat_messages,
    stream_chat_rejects,
    stream_conversion_adjustments,
    stream_margin_campaign_totals,
    stream_vendor_gmv,
)

__all__ = [
    "stream_backlog_summary", "stream_backlog_flow_daily", "stream_vendor_gmv", "stream_chat_messages", "stream_chat_rejects",
    "stream_conversion_adjustments", "stream_margin_campaign_totals",
]
