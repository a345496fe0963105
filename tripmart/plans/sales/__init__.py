"""Reports on the carriers' stored tickets: revenue, seats and transactions."""
