"""Column expressions: measures, calendars, text parsing and per-series forecasters."""
