-- Raw history and feed together; the position puts history first, then batches in order.
SELECT * EXCLUDE (batch_no, arrived_at)
         REPLACE (struct_pack(from_feed := batch_no IS NOT NULL, batch_no, row_seq) AS row_seq)
FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM invoice_feed)
