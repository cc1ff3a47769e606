"""Default parameters for the named queries.

The jobs themselves take every date as an argument. The named queries pin these dates, so that a
query over a given extract returns the same rows regardless of when it runs.
"""

from datetime import date, datetime

# Extract timestamp, used as the current time.
RUN_TIME = datetime(2025, 4, 1, 6)
RUN_DATE = RUN_TIME.date()

# The topic retains no messages from before this date.
RETENTION_START = date(2025, 3, 4)

# Fraud models are trained on payments before this cutoff and evaluated on later ones.
TRAINING_END = datetime(2025, 3, 1)
