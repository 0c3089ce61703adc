"""Wallet activity: payments, funding, refunds, services and fines."""
