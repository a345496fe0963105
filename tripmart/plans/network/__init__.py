"""Price, connection and distance reports for available departures."""
