-- Lenient numbers plus Benefits / Salary * 100 rounded half to even to 3 places.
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
), nums AS (
    SELECT resource_id, page_offset, _id, Sector, Last_Name, First_Name,
           CASE WHEN regexp_matches(trim(replace(replace(Salary, '$', ''), ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(replace(Salary, '$', ''), ',', '')) AS DOUBLE) END AS Salary, CASE WHEN regexp_matches(trim(replace(replace(Benefits, '$', ''), ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(replace(Benefits, '$', ''), ',', '')) AS DOUBLE) END AS Benefits,
           Employer, Job_title, CASE WHEN regexp_matches(trim(Year), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(TRY_CAST(trim(Year) AS DECIMAL(38,10)) AS INTEGER) END AS Year
    FROM flat
)
SELECT *, CASE WHEN Salary <> 0 THEN round_even(Benefits / Salary * 100 * 1000, 0) / 1000 END
          AS Award_percentage
FROM nums
