-- The ten countries with the most revenue.
-- uses: clean_transactions
SELECT country, row_number() OVER (ORDER BY sum(line_total) DESC, country)::INT AS place,
       sum(line_total)::DOUBLE AS revenue
FROM clean_transactions
WHERE country IS NOT NULL
GROUP BY country
QUALIFY place <= 10
