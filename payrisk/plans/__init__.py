"""Batch jobs: operators wired to the input tables and to stored outputs.

A job takes the session and the folder of input tables, then optional parameters, and returns its result as
a DataFrame. A job that stores something takes ``output_dir``; without it the files go to a scratch folder
that is removed when the application ends.
"""

from datetime import UTC, datetime

# No job reads the clock, so every run can be repeated. Scheduled runs pass their own ``as_of``.
DEFAULT_AS_OF = datetime(2024, 3, 1, tzinfo=UTC)
