-- The customer history as an administrator and as an analyst see it.
-- uses: customer_versions
SELECT 'ADMIN' AS viewer_role, * FROM customer_versions
UNION ALL
SELECT 'ANALYST', * REPLACE (left(name, 1) || '***' AS name) FROM customer_versions
