"""cumulus: Spark jobs for daily snapshots of cumulative case counts.

Landed daily snapshot files are typed and rolled up by country; two days
are compared; the top movers are ranked and rendered as a text report;
chat ids from an update feed are registered; and the report is addressed
to every subscriber through an outbox table. Batch jobs live in
:mod:`cumulus.plans`, their building blocks in :mod:`cumulus.operators`,
:mod:`cumulus.sources` and :mod:`cumulus.functions`, and the incremental
versions in :mod:`cumulus.streaming`.
"""
