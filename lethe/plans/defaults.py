"""Default parameters of the packaged jobs, fixed so that repeated runs give equal results.

Times have no zone. The load times bracket the daily files (which land from 2025-01-01 to
2025-01-14): the historical load is stamped before them and the daily merge after them.
"""

import datetime as dt

LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)  # historical load, L0
DAILY_LOAD_TIME = dt.datetime(2025, 1, 15, 0, 0, 0)  # daily merge, L1 > L0
RUN_TIME = dt.datetime(2025, 1, 15, 0, 0, 0)  # erasure run time written to the audit log
AS_OF = dt.datetime(2025, 1, 15, 0, 0, 0)  # "now" for open-request ages
DEADLINE_DAYS = 30
IDLE_TIME = dt.timedelta(days=365)  # after which an account counts as inactive
DIGEST_SALT = "lethe-erasure-digest-v1"
SESSION_GAP_MINUTES = 30
TOP_K = 100
HEAVY_PHI = 0.001
SPOT_CHECK_FRACTION = 0.01
SPOT_CHECK_SEED = 20250115
LATE_DELAY_HOURS = 24
WITHDRAWN_DAY = dt.date(2025, 1, 7)  # whose daily files are taken back
RELEASE_SALT = "release-1"
RELEASE_K = 5  # users who must share a country and sign-up year for a release to show them
