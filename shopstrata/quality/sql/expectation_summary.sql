SELECT count(*) FILTER (c.passed) AS passed, count(*) FILTER (NOT c.passed) AS failed,
       count(*) AS total, failed = 0 AS all_passed
FROM checked c
