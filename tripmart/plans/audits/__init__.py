"""Data quality reports on data that the loads drop, obscure or never request."""
