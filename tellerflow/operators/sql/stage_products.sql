-- Enrollment rows as raw text.
SELECT account_number, client_number, product_type, account_status, credit_limit, loan_amount, account_balance
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'product enrollment'
