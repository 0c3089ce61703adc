WITH links(link, given, is_found) AS (
    SELECT 'user_accounts.user_id', user_id, user_id IN (SELECT user_id FROM wallet_users) FROM user_accounts
    UNION ALL
    SELECT 'wallet_txns.user_id', user_id, user_id IN (SELECT user_id FROM wallet_users) FROM wallet_txns
    UNION ALL
    SELECT 'app_feed.user_id', user_id, user_id IN (SELECT user_id FROM wallet_users) FROM app_feed
    UNION ALL
    SELECT 'account_log.account_id', account_id, account_id IN (SELECT account_id FROM user_accounts) FROM account_log
    UNION ALL
    SELECT 'loans.account_id', account_id, account_id IN (SELECT account_id FROM user_accounts) FROM loans
    UNION ALL
    SELECT 'invoices.account_id', account_id, account_id IN (SELECT account_id FROM user_accounts) FROM invoices
    UNION ALL
    SELECT 'invoices.loan_id', loan_id, loan_id IN (SELECT loan_id FROM loans) FROM invoices
    UNION ALL
    SELECT 'repayments.invoice_id', invoice_id, invoice_id IN (SELECT invoice_id FROM invoices) FROM repayments
    UNION ALL
    SELECT 'loans.transaction_id', transaction_id, transaction_id IN (SELECT transaction_id FROM wallet_txns) FROM loans
    UNION ALL
    SELECT 'wallet_txns.original_id', original_id, original_id IN (SELECT transaction_id FROM wallet_txns)
    FROM wallet_txns
    UNION ALL
    SELECT 'app_feed.transaction_id', transaction_id, transaction_id IN (SELECT transaction_id FROM wallet_txns)
    FROM app_feed
    UNION ALL
    SELECT 'wallet_txns.merchant_id', merchant_id, merchant_id IN (SELECT merchant_id FROM merchants) FROM wallet_txns
), audited AS (
    SELECT unnest([
        'user_accounts.user_id', 'wallet_txns.user_id', 'app_feed.user_id', 'account_log.account_id',
        'loans.account_id', 'invoices.account_id', 'invoices.loan_id', 'repayments.invoice_id',
        'loans.transaction_id', 'wallet_txns.original_id', 'app_feed.transaction_id', 'wallet_txns.merchant_id'
    ]) AS link
)
SELECT link, count(links.link) AS row_count, count(links.link) - count(given) AS null_count,
    count(given) FILTER (NOT is_found) AS orphan_count,
    count(DISTINCT given) FILTER (NOT is_found) AS orphan_keys
FROM audited LEFT JOIN links USING (link)
GROUP BY link
