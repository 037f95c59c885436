-- The feed's rows, to stand in for the history.
SELECT * FROM invoice_feed
