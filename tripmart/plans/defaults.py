"""Default dates for the ``queries`` modules, based on two weeks of April 2024.

The jobs themselves have no default dates and never read the system clock.
"""

from tripmart.functions.dates import DayRange

# Date of the first daily run, and the as-of date for reports.
RUN_DATE = "2024-04-02"
TODAY = "2024-04-15"

SALES_DAYS = DayRange.of("2023-07-01", TODAY)
TRIP_DAYS = DayRange.of("2024-04-01", "2024-04-14")
LOOKUP_DAYS = DayRange.of("2024-04-03", "2024-04-22")
COMING_DAYS = DayRange.of("2024-04-03", "2024-04-16")

# A trip date within the stored history, and the last trip date with stored tickets.
STORED_TRIP_DATE = "2024-03-21"
LAST_STORED_TRIP_DATE = "2024-03-31"

# Cutoffs between each model's training and prediction periods.
RISK_CUTOFF = "2024-01-01"
WIN_CUTOFF = "2024-02-01"
FORECAST_DAYS = DayRange.of("2024-03-25", "2024-03-31")

# Start dates of the second and third incremental loads of the anti-fraud mart.
MART_LOAD_STARTS = ("2024-04-01", "2024-04-08")
