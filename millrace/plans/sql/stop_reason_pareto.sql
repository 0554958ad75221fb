-- Stop reasons per factory by frequency, with share, rank and cumulative share.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM machine_events),
s AS (
  SELECT m.factory_id,
         upper(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.reason') = 'VARCHAR'
                    THEN json_extract_string(payload, '$.reason') END) AS reason
  FROM e JOIN machines m USING (machine_id) WHERE upper(trim(e.event_type)) = 'STOP'
),
c AS (SELECT factory_id, reason, count(*) AS n_stops FROM s GROUP BY 1, 2),
r AS (
  SELECT *, n_stops / sum(n_stops) OVER (PARTITION BY factory_id) AS share,
         CAST(row_number() OVER (PARTITION BY factory_id ORDER BY n_stops DESC, reason ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT *, sum(share) OVER (PARTITION BY factory_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_share FROM r
