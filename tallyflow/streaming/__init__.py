"""Stream execution and state management: totals, windows, sessions and buffered rows."""
