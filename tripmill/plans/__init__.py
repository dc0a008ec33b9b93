"""Jobs and reports, with one package per subject area.

In each package, ``tables`` declares the schemas and the other modules operate on DataFrames and stored
tables. ``queries`` runs them with their standard parameters on a dataset directory, and ``sql`` defines
the same results in DuckDB SQL, as an independent reference implementation for tests.
"""

from datetime import datetime

# The fixed timestamp that the standard queries use as the current time, so their results are reproducible.
REPORTING_TIME = datetime(2026, 7, 1)
