"""Payment dispute status, history and hotspot reports."""
