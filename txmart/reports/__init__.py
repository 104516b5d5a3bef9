"""Business reports built on the warehouse.

Reports take `transactions` (one row per transaction, as in staging) and, where needed, `users` (one row per user).
Currencies aren't converted. Most reports pre-aggregate transactions to a few rows per user before joining
to users, which avoids skew from high-volume users and null user IDs.
"""
