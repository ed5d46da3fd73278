SELECT product_id,
    count(*) FILTER (name IS NULL) AS clean_records, coalesce(sum(score) FILTER (name IS NULL), 0) AS clean_score,
    count(name) AS denied_records, coalesce(sum(score) FILTER (name IS NOT NULL), 0) AS denied_score
FROM records LEFT JOIN listed ON sender = name
GROUP BY product_id
