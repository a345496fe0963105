"""Maintenance of the ticket and departure tables: upserts, repairs and reprocessing."""
