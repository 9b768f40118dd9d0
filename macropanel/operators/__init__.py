"""Reusable ``DataFrame -> DataFrame`` transformations.

``by`` lists the key columns that identify a panel; ``by=()`` treats the table as a single panel.

Raw observations are only filtered, joined or aggregated, which Spark can parallelize even for a skewed key.
Window functions run on aggregated rows, at most one per date, so the date range bounds every window partition.
Where that bound does not hold, ``blocked`` and ``ranking`` split the partition into smaller chunks.
"""
