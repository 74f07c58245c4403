-- The salary table after merging every good fetch by _id, newest fetch winning.
WITH checked AS (
    SELECT *,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_type(body, '$.success') <> 'BOOLEAN'
                              OR json_extract_string(body, '$.success') <> 'true', true) THEN 'not_success'
                WHEN coalesce(json_type(body, '$.result.records') <> 'ARRAY', true) THEN 'no_records'
           END AS reason
    FROM salary_pages
), records AS (
    SELECT page_id, fetched_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS pos
    FROM (SELECT page_id, fetched_at,
                 from_json(json_extract(body, '$.result.records'), '["JSON"]') AS recs
          FROM checked WHERE reason IS NULL)
), flat AS (
    SELECT page_id, fetched_at, pos,
           CASE WHEN json_type(rec->'_id') IN ('UBIGINT', 'BIGINT') THEN (rec->>'_id')::BIGINT END AS _id,
           rec->>'Sector' AS Sector, rec->>'Last Name' AS Last_Name,
           rec->>'First Name' AS First_Name, rec->>'Salary' AS Salary,
           rec->>'Benefits' AS Benefits, rec->>'Employer' AS Employer,
           rec->>'Job title' AS Job_title, rec->>'Year' AS Year
    FROM records
), typed AS (
    SELECT page_id, fetched_at, pos, _id::INTEGER AS _id, Sector, Last_Name, First_Name,
           CASE WHEN regexp_matches(trim(replace(replace(Salary, '$', ''), ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(replace(Salary, '$', ''), ',', '')) AS DECIMAL(20,2)) END AS Salary,
           CASE WHEN regexp_matches(trim(replace(replace(Benefits, '$', ''), ',', '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trim(replace(replace(Benefits, '$', ''), ',', '')) AS DECIMAL(20,2)) END AS Benefits,
           Employer, Job_title, CASE WHEN regexp_matches(trim(Year), '^[+-]?[0-9]+(\.0*)?$') THEN TRY_CAST(TRY_CAST(trim(Year) AS DECIMAL(38,10)) AS INTEGER) END AS Year
    FROM flat WHERE _id IS NOT NULL AND coalesce(length(Sector) <= 255, true) AND coalesce(length(Last_Name) <= 255, true) AND coalesce(length(First_Name) <= 255, true) AND coalesce(length(Employer) <= 255, true) AND coalesce(length(Job_title) <= 255, true)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS r
    FROM typed
)
SELECT _id, Sector, Last_Name, First_Name, Salary, Benefits, Employer, Job_title, Year,
       (CASE WHEN Salary <> 0 THEN
            round_even(Benefits::DOUBLE / Salary::DOUBLE * 100.0 * 1000.0, 0) / 1000.0
        END)::DECIMAL(10,3) AS Award_percentage
FROM ranked WHERE r = 1
