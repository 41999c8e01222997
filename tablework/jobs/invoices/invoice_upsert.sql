WITH target AS (
    SELECT * EXCLUDE (load_name) FROM invoice_lines WHERE load_name <> 'upsert'
), delivery AS (
    SELECT * EXCLUDE (load_name) FROM invoice_lines WHERE load_name = 'upsert'
), unambiguous AS (
    FROM delivery QUALIFY count(*) OVER (PARTITION BY invoice_no, stock_code) = 1
), merged AS (
    SELECT target.* FROM target ANTI JOIN unambiguous USING (invoice_no, stock_code)
    UNION ALL
    SELECT unambiguous.* FROM unambiguous JOIN target USING (invoice_no, stock_code)
    UNION ALL
    SELECT delivery.* FROM delivery ANTI JOIN target USING (invoice_no, stock_code)
)
SELECT * FROM merged
