"""Streaming versions of the batch operators that produce identical results.

Rows can arrive days late and change events that were already emitted. A watermark would have to
drop such rows or delay every result. Instead, each micro-batch is appended to a stored history,
the affected machines or production batches are *replayed* through the batch operators from their
earliest new row, and the changed rows are merged into the result tables. In-order rows need no
replay of earlier data: processing resumes from the stored state of their machine or production
batch, regardless of the size of the history.

No micro-batch lists a whole table. Mutable rows live in the table's open partition, final rows
are partitioned by the date they became final, and tables used for key lookups are bucketed.
"""
