-- The distinct clean lines of history and feed.
-- uses: merged = clean_transactions(invoice_lines = history_and_feed)
SELECT if(row_seq['from_feed'], 'feed', 'history') AS source, row_seq['row_seq'] AS row_seq,
       merged.row_seq['batch_no'] AS batch_no, * EXCLUDE (row_seq)
FROM merged
