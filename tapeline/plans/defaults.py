"""Default timestamps for plan parameters."""

from datetime import datetime, timezone

# Reference time used as "now" in relative time calculations.
AS_OF = datetime(2025, 3, 3, 13, 30, 30, tzinfo=timezone.utc)
CHART_OPENED_AT = datetime(2025, 3, 3, 12, 0, tzinfo=timezone.utc)
PERIOD_START = datetime(2025, 2, 26, 0, 0, tzinfo=timezone.utc)
PERIOD_END = datetime(2025, 3, 3, 14, 0, tzinfo=timezone.utc)

# Time of the first run in plans that run a job twice.
LAST_BATCH_RUN = datetime(2025, 3, 3, 13, 20, tzinfo=timezone.utc)
FIRST_LAKE_LOAD = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
FIRST_COMPACTION = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
FIRST_DATABASE_LOAD = datetime(2025, 3, 1, 10, 30, tzinfo=timezone.utc)

RULES_EDITED_AT = datetime(2025, 3, 1, 0, 0, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2025, 3, 2, 0, 0, tzinfo=timezone.utc)
