SELECT table_name, count(*) AS checks_run, count(failure) AS checks_failed,
       coalesce(string_agg(failure, ';' ORDER BY failure), '') AS failed_checks,
       (SELECT min(status) FROM dq_suite) AS run_status
FROM (
    SELECT table_name, CASE status WHEN 'FAIL' THEN check_name || ':' || column_name END AS failure
    FROM dq_suite
)
GROUP BY table_name
