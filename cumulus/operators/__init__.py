"""DataFrame-to-DataFrame building blocks: rollups, day comparison, ranking, rendering, subscribers, outbox."""
