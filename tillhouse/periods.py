"""Default business dates for the built-in queries."""

from datetime import date

# Reference date used as "today".
AS_OF = date(2025, 6, 30)

# First date for which daily metrics are rebuilt.
FIRST_TRADING_DAY = date(2023, 7, 1)

# Quarter-end dates on which history is loaded, with one incremental run per date.
RUN_DATES = (date(2024, 12, 31), date(2025, 3, 31), AS_OF)

# Last date of training data for the customer models; the following quarter is held out.
MODEL_CUTOFF = date(2025, 3, 31)

# Last date of training data for the sales forecast; the following four weeks are held out.
FORECAST_CUTOFF = date(2025, 6, 2)
