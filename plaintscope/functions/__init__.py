"""Column expression helpers: functions that take columns and return a column."""
