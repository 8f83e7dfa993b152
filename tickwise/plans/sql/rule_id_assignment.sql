sub_groups AS (
    SELECT s.submission_id, s.submitted_at, CAST(g AS INTEGER) AS group_no,
        array_to_string(string_split(s.line, ',')[6 * g + 1 : 6 * g + 6], ',') AS fields
    FROM rule_submissions s, range(0, CAST(len(string_split(s.line, ',')) // 6 AS BIGINT)) t(g)
),
numbered AS (
    SELECT *, (SELECT coalesce(max(alert_id) + 1, 0) FROM rules)
        + row_number() OVER (ORDER BY submitted_at NULLS LAST, submission_id, group_no) - 1 AS alert_id
    FROM sub_groups
)
SELECT CAST(alert_id AS BIGINT) AS alert_id, submission_id, group_no, CAST(alert_id AS VARCHAR) || ',' || fields AS line
FROM numbered
