-- Totals for every subset of segment, country and month.
-- uses: lines_with_segment
SELECT ['segment+country+month', 'segment+country', 'segment+month', 'segment', 'country+month',
        'country', 'month', 'total'][grouping(segment, country, month) + 1] AS grain,
       segment, country, month,
       count(*) AS lines,
       sum(line_total)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT (customer_id, invoice)) FILTER (invoice IS NOT NULL) AS invoices
FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS month FROM lines_with_segment)
GROUP BY CUBE (segment, country, month)
HAVING count(*) > 0
