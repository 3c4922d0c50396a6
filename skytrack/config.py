"""Constants shared by the jobs.

All instants are UTC epoch seconds.
"""

# Default report instant for the runners in ``skytrack.jobs``: 2026-05-10
# 12:00 UTC, inside the tracked fortnight. Pass ``as_of`` to report at any
# other instant.
REPORT_AS_OF = 1778414400

# Days that ``reports_from_files`` reads unless it is given others.
REPORT_DAYS = ("2026-05-08", "2026-05-09", "2026-05-10")

# When the two landed refreshes of the lookups were fetched.
REFRESH_DATES = ("2026-05-03", "2026-05-10")

# Arrival predictions learn from flights that arrived before this instant, and
# are made for those that departed later: 2026-05-14 00:00 UTC.
PREDICTION_CUTOFF_S = 1778716800

# Start of the tracked fortnight (2026-05-04 00:00 UTC) and its length in
# hours; ``hourly_active_flights`` reports one row per hour of it.
TRACKING_START_S = 1777852800
TRACKING_HOURS = 14 * 24

# Epoch seconds of 2100-01-01. A departure or arrival at or beyond it is
# treated as corrupt (for instance a value sent in milliseconds).
MAX_VALID_EPOCH_S = 4102444800

# Hub airport for ``hops_from_hub``.
DEFAULT_HUB_ICAO = "EHB1"

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0

# Gap that closes a tracking session of one flight's messages, in seconds.
SESSION_GAP_S = 1800
