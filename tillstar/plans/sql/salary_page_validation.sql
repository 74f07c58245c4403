-- Every failed fetch with its reason and whether the page has a good fetch.
WITH checked AS (
    SELECT *,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_type(body, '$.success') <> 'BOOLEAN'
                              OR json_extract_string(body, '$.success') <> 'true', true) THEN 'not_success'
                WHEN coalesce(json_type(body, '$.result.records') <> 'ARRAY', true) THEN 'no_records'
           END AS reason
    FROM salary_pages
)
SELECT page_id, resource_id, page_offset, http_status, reason,
       EXISTS (SELECT 1 FROM checked g WHERE g.reason IS NULL AND g.resource_id = c.resource_id
                                         AND g.page_offset = c.page_offset) AS recovered
FROM checked c WHERE reason IS NOT NULL
