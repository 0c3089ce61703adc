SELECT DISTINCT p.transaction_id, f.transaction_id AS funding_id, user_id, amount, f.transaction_type AS funding_type,
    date_diff('microsecond', f.transaction_date, p.transaction_date) / 1e6 AS gap_seconds
FROM wallet_txns p JOIN wallet_txns f USING (user_id, amount)
WHERE p.transaction_type LIKE '%P2M%' AND regexp_matches(f.transaction_type, 'BDPT|M2P')
    AND gap_seconds > 0 AND gap_seconds < 60
