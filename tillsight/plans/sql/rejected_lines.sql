-- The lines that cleaning drops.
-- uses: judged_lines
SELECT row_seq, invoice, customer_id, reason,
       CASE WHEN reason = 'duplicate' THEN first_row_seq END AS kept_row_seq
FROM judged_lines
WHERE reason IS NOT NULL
