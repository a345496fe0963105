"""Fraud signals on orders, cards and accounts."""
