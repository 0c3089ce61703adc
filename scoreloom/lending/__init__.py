"""The three lending products: buy now, pay later (BNPL), credit lines (CREDIT) and handset leases (LEASE)."""
