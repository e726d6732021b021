SELECT file_id, count(*) AS records, count(*) FILTER (outcome = 'ko') AS rejected,
    2 * rejected > records AS held,
    if(held, 0, records - rejected) AS published, if(held, 0, rejected) AS discarded
FROM (${checked_records})
GROUP BY file_id
