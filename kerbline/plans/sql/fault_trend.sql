WITH records AS (
  SELECT strftime(start_ts, '%Y-%m') AS start_month, string_split(faulty_fields, ',') AS fields,
    count(*) OVER (PARTITION BY start_month) AS in_month
  FROM $typed_records
)
SELECT start_month, field, count(*) AS records, count(*) / any_value(in_month) AS share
FROM (SELECT *, unnest(fields) AS field FROM records)
WHERE field <> '' GROUP BY ALL
