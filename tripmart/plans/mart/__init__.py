"""Anti-fraud mart: each sold seat joined to the dispute notifications for its order."""
