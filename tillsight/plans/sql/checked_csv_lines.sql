-- Every line of CSV text with its typed values and its outcome.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"]|"")*"|[^",][^,]*|),){8}')
                THEN [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(
                          line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
           END AS fields
    FROM invoice_csv
), headers AS (
    SELECT file_name, fields AS names
    FROM split
    WHERE line_no = 1
      AND list_sort(fields) = ['Country', 'Customer ID', 'Description', 'Invoice', 'InvoiceDate',
                               'Price', 'Quantity', 'StockCode']
), records AS (
    SELECT *,
           map(names, [if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, field)
                       FOR field IN fields]) AS texts
    FROM split LEFT JOIN headers USING (file_name)
), typed AS (
    SELECT *, texts['Invoice'] AS invoice, texts['StockCode'] AS stock_code,
           texts['Description'] AS description, texts['Country'] AS country,
           TRY_CAST(regexp_extract(texts['Quantity'], '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS quantity,
           TRY_CAST(regexp_extract(texts['Customer ID'], '^(-?\d+)(\.\d+)?$', 1) AS BIGINT)
               AS customer_id,
           TRY_CAST(regexp_extract(texts['Price'], '^-?\d+(\.\d+)?$') AS DECIMAL(18, 4)) AS price,
           CASE WHEN regexp_full_match(texts['InvoiceDate'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                 AND texts['InvoiceDate'] >= '0001'
                THEN try_strptime(texts['InvoiceDate'], '%Y-%m-%d %H:%M:%S')
           END AS invoice_ts
    FROM records
)
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN names IS NULL THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN (quantity IS NULL) <> (texts['Quantity'] IS NULL)
              OR (invoice_ts IS NULL) <> (texts['InvoiceDate'] IS NULL)
              OR (price IS NULL) <> (texts['Price'] IS NULL)
              OR (customer_id IS NULL) <> (texts['Customer ID'] IS NULL) THEN 'bad_value'
            ELSE 'accepted'
       END AS outcome
FROM typed
