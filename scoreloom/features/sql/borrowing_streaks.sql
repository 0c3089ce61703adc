-- uses: loan_uses
WITH starts AS (
    SELECT register_based_id, product, use_day AS first_day FROM loan_uses
    EXCEPT
    SELECT register_based_id, product, use_day + 1 FROM loan_uses
)
SELECT u.register_based_id, u.product, first_day, max(use_day) AS last_day,
    count(DISTINCT use_day)::INT AS day_count, count(*) AS use_count
FROM loan_uses u
ASOF JOIN starts s ON s.register_based_id = u.register_based_id AND s.product = u.product AND use_day >= first_day
WHERE u.product <> 'BNPL'
GROUP BY ALL
