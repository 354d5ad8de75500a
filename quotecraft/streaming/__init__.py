"""Continuous versions of the history jobs, fed by arriving extract files.

Extracts arrive as files in one folder per table and are read as streams
with declared schemas.  Arrived rows are stored, and each micro-batch joins its own
to them: a job meets its cost row, or an order line its header and releases, whichever
arrives first.  Results are upserted into keyed change-log tables from ``foreachBatch``;
each micro-batch writes only its own folders, so a replayed batch after a restart
overwrites itself and nothing is duplicated.
"""
