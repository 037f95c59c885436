-- Logged features and their z-scores.
-- uses: customer_rfm
SELECT *,
       if(min(log_recency) OVER () = max(log_recency) OVER (), 0,
          (log_recency - avg(log_recency) OVER ()) / stddev_pop(log_recency) OVER ()) AS z_recency,
       if(min(log_frequency) OVER () = max(log_frequency) OVER (), 0,
          (log_frequency - avg(log_frequency) OVER ()) / stddev_pop(log_frequency) OVER ())
           AS z_frequency,
       if(min(log_monetary) OVER () = max(log_monetary) OVER (), 0,
          (log_monetary - avg(log_monetary) OVER ()) / stddev_pop(log_monetary) OVER ())
           AS z_monetary
FROM (
    SELECT customer_id, ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency,
           ln(1 + monetary) AS log_monetary
    FROM customer_rfm
    WHERE recency IS NOT NULL
)
