WITH events AS ${decoded_events}, decided AS (
    SELECT id,
        CASE WHEN NOT well_formed THEN 'still_malformed'
             WHEN EXISTS (SELECT 1 FROM events AS later
                          WHERE later.well_formed AND later.processing_status = 'PROCESSED' AND later.id > failed.id
                            AND later.entity = failed.entity AND later.record_id = failed.record_id) THEN 'superseded'
             ELSE 'requeued' END AS decision,
        if(well_formed, entity, NULL) AS entity, if(well_formed, record_id, NULL) AS record_id
    FROM events AS failed WHERE processing_status = 'ERROR'
)
SELECT *, if(decision = 'requeued', 'NEW', 'ERROR') AS new_status FROM decided
