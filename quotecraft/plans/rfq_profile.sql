-- Line count and distinct normalised part count per quote.
SELECT quote_number, CAST(count(*) AS BIGINT) AS rfq_rows,
       CAST(count(DISTINCT NULLIF(upper(rtrim(part_number)), '')) AS BIGINT) AS unique_parts
FROM rfq_lines GROUP BY quote_number
