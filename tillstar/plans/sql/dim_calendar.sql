SELECT calendar.*, count(tid) AS transactions
FROM calendar LEFT JOIN headers ON tdate = fulldate
GROUP BY ALL
