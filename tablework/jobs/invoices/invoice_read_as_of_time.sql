SELECT 'before_first' AS probe, NULL::BIGINT AS table_version, NULL::BIGINT AS n_rows, NULL::BIGINT AS total_quantity
UNION ALL
SELECT 'at_first', 0, count(*), sum(quantity)::BIGINT FROM invoice_lines WHERE load_name = 'initial'
UNION ALL
SELECT 'before_last', 1, count(*), sum(quantity)::BIGINT FROM invoice_lines WHERE load_name IN ('initial', 'append')
UNION ALL
SELECT 'now', 2, count(*), sum(quantity)::BIGINT FROM invoice_lines
