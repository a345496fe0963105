"""Individual job steps exposed as standalone queries for debugging loads."""
