-- One row per problem found in a raw salary record.
WITH checked AS (
    SELECT *,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_type(body, '$.success') <> 'BOOLEAN'
                              OR json_extract_string(body, '$.success') <> 'true', true) THEN 'not_success'
                WHEN coalesce(json_type(body, '$.result.records') <> 'ARRAY', true) THEN 'no_records'
           END AS reason
    FROM salary_pages
), current AS (
    SELECT resource_id, page_offset,
           arg_max(page_id, (fetched_at, page_id)) AS page_id,
           max(fetched_at) AS fetched_at
    FROM checked WHERE reason IS NULL
    GROUP BY resource_id, page_offset
), records AS (
    SELECT c.resource_id, c.page_offset,
           unnest(from_json(json_extract(p.body, '$.result.records'), '["JSON"]')) AS rec
    FROM current c JOIN salary_pages p USING (page_id)
), flat AS (
    SELECT resource_id, page_offset,
           CASE WHEN json_type(rec->'_id') IN ('UBIGINT', 'BIGINT') THEN (rec->>'_id')::BIGINT END AS _id,
           rec->>'Sector' AS Sector, rec->>'Last Name' AS Last_Name,
           rec->>'First Name' AS First_Name, rec->>'Salary' AS Salary,
           rec->>'Benefits' AS Benefits, rec->>'Employer' AS Employer,
           rec->>'Job title' AS Job_title, rec->>'Year' AS Year
    FROM records
), t AS (
    SELECT *, trim(replace(replace(Salary, '$', ''), ',', '')) AS s,
              trim(replace(replace(Benefits, '$', ''), ',', '')) AS b, trim(Year) AS y
    FROM flat
)
SELECT resource_id, page_offset, _id, 'missing_id' AS reason, NULL::VARCHAR AS value FROM t WHERE _id IS NULL
UNION ALL
SELECT resource_id, page_offset, _id, 'text_too_long', NULL FROM t WHERE NOT (coalesce(length(Sector) <= 255, true) AND coalesce(length(Last_Name) <= 255, true) AND coalesce(length(First_Name) <= 255, true) AND coalesce(length(Employer) <= 255, true) AND coalesce(length(Job_title) <= 255, true))
UNION ALL
SELECT resource_id, page_offset, _id, 'malformed_salary', Salary FROM t
WHERE s <> '' AND NOT regexp_matches(s, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
UNION ALL
SELECT resource_id, page_offset, _id, 'malformed_benefits', Benefits FROM t
WHERE b <> '' AND NOT regexp_matches(b, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
UNION ALL
SELECT resource_id, page_offset, _id, 'malformed_year', Year FROM t
WHERE y <> '' AND NOT regexp_matches(y, '^[+-]?[0-9]+(\.0*)?$')
