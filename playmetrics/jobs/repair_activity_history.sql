-- Each distinct activity row once.
SELECT DISTINCT * FROM activity_log
