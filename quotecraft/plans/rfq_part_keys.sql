-- Distinct normalised RFQ part numbers with their line and quote counts.
SELECT upper(rtrim(part_number)) AS part_number, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT quote_number) AS BIGINT) AS quote_count
FROM rfq_lines WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''
GROUP BY 1
