-- Dashboard stamp and badge date of each distinct request instant, at +05:30.
SELECT as_of, strftime((as_of AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%d %b %Y, %H:%M IST') AS stamp,
       strftime((as_of AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE, '%d %b %Y') AS badge_date
FROM (SELECT DISTINCT requested_at AS as_of FROM job_pages)
