"""Default dates and file names for the named queries."""

from datetime import date, datetime

TODAY = date(2024, 6, 16)
LAST_LANDING_DAY = date(2024, 6, 18)
LAST_REFRESH = datetime(2024, 6, 13)

# Train/test split: models are trained on data before these dates and evaluated on the rest.
HISTORY_CUTOFF = date(2024, 6, 1)
READINGS_CUTOFF = date(2024, 6, 3)

# Published and draft versions of the tide table shared by all stations.
PUBLISHED_TIDE_FILE = "mare_publicada.csv"
DRAFT_TIDE_FILE = "mare_em_edicao.csv"
