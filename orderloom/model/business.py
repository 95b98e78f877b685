"""Order statuses and the default reporting calendar."""

from datetime import date

ORDER_STATUSES = ("PLACED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
REVENUE_STATUSES = ("PAID", "SHIPPED", "DELIVERED")
LOST_STATUSES = ("CANCELLED", "RETURNED")
INITIAL_STATUS = "PLACED"

# Default date range for reports and monthly partitions. The *_END dates are exclusive.
SEASON_START = date(2025, 1, 1)
SEASON_LAST_DAY = date(2025, 5, 31)
SEASON_END = date(2025, 6, 1)

# Default month for single-period queries.
FOCUS_START = date(2025, 3, 1)
FOCUS_LAST_DAY = date(2025, 3, 31)
FOCUS_END = date(2025, 4, 1)

# Models train only on orders before this date, leaving the season's last month as the test set.
HOLDOUT_START = date(2025, 5, 1)

# Maximum number of distinct products in a generated order.
MAX_GENERATED_LINES = 5
