-- Type and completeness of each column of the typed salary table.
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
), ingest AS (
    SELECT _id::INTEGER AS _id, Sector, Last_Name, First_Name,
           CASE WHEN regexp_matches(trim(replace(replace(Salary, '$', ''), ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(replace(Salary, '$', ''), ',', '')) AS DECIMAL(20,2)) END AS Salary,
           CASE WHEN regexp_matches(trim(replace(replace(Benefits, '$', ''), ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(replace(Benefits, '$', ''), ',', '')) AS DECIMAL(20,2)) END AS Benefits,
           Employer, Job_title, CASE WHEN regexp_matches(trim(Year), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(TRY_CAST(trim(Year) AS DECIMAL(38,10)) AS INTEGER) END AS Year
    FROM flat
    WHERE _id IS NOT NULL AND coalesce(length(Sector) <= 255, true) AND coalesce(length(Last_Name) <= 255, true) AND coalesce(length(First_Name) <= 255, true) AND coalesce(length(Employer) <= 255, true) AND coalesce(length(Job_title) <= 255, true)
), typed AS (
    SELECT *, (CASE WHEN Salary <> 0 THEN
                   round_even(Benefits::DOUBLE / Salary::DOUBLE * 100.0 * 1000.0, 0) / 1000.0
               END)::DECIMAL(10,3) AS Award_percentage
    FROM ingest
)
SELECT position::INTEGER AS position, column_name, data_type, non_null_count, row_count FROM (
    SELECT 0 AS position, '_id' AS column_name, 'int' AS data_type, count(_id) AS non_null_count, count(*) AS row_count FROM typed
    UNION ALL SELECT 1, 'Sector', 'string', count(Sector), count(*) FROM typed
    UNION ALL SELECT 2, 'Last_Name', 'string', count(Last_Name), count(*) FROM typed
    UNION ALL SELECT 3, 'First_Name', 'string', count(First_Name), count(*) FROM typed
    UNION ALL SELECT 4, 'Salary', 'decimal(20,2)', count(Salary), count(*) FROM typed
    UNION ALL SELECT 5, 'Benefits', 'decimal(20,2)', count(Benefits), count(*) FROM typed
    UNION ALL SELECT 6, 'Employer', 'string', count(Employer), count(*) FROM typed
    UNION ALL SELECT 7, 'Job_title', 'string', count(Job_title), count(*) FROM typed
    UNION ALL SELECT 8, 'Year', 'int', count(Year), count(*) FROM typed
    UNION ALL SELECT 9, 'Award_percentage', 'decimal(10,3)', count(Award_percentage), count(*) FROM typed
)
