SELECT *, 'kept' AS origin FROM raw_events ANTI JOIN latest_arrivals USING (event_id)
UNION ALL
SELECT *, if(event_id IN (SELECT event_id FROM raw_events), 'updated', 'inserted')
FROM latest_arrivals
