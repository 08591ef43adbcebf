-- Vendor codes whose lines carry more than one name spelling.
WITH p AS (
    SELECT DISTINCT allocated_vendor_code AS code, allocated_vendor_name AS name FROM ff_lines
    WHERE allocated_vendor_code IS NOT NULL AND allocated_vendor_name IS NOT NULL
),
v AS (SELECT code, count(*) AS spellings, list_sort(list(name)) AS names FROM p GROUP BY code HAVING count(*) > 1),
o AS (
    SELECT a.code, count(DISTINCT b.code) AS other_codes
    FROM (SELECT DISTINCT code, lower(name) AS l FROM p WHERE code IN (SELECT code FROM v)) a
    JOIN (SELECT DISTINCT code, lower(name) AS l FROM p) b ON a.l = b.l AND a.code <> b.code
    GROUP BY a.code
)
SELECT v.code AS allocated_vendor_code, spellings, names, coalesce(other_codes, 0) AS other_codes
FROM v LEFT JOIN o ON v.code = o.code
