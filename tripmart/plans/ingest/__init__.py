"""Daily ingestion: yesterday's tickets for every known service, then tomorrow's departures."""
