SELECT
    file_name,
    line_count,
    unreadable_lines,
    nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM (
    SELECT
        file_name,
        count(*) AS line_count,
        count(*) FILTER (line_id NOT IN (SELECT line_id FROM records)) AS unreadable_lines,
        list_sort(list(json_line)) AS content
    FROM archive_lines
    GROUP BY file_name
)
