-- The first shift of each parcel's feed and zone that starts once the parcel exists.
-- Views: parcels (feed_id, parcel_id, zone, created_at) and slots (feed_id, slot_id, zone, created_at,
-- shift_start as seconds after midnight). A shift starts on the day its slot was created, or on the next.
WITH shifts AS (
  SELECT feed_id, zone, slot_id,
         CASE WHEN same_day >= created_at THEN same_day ELSE same_day + INTERVAL 1 DAY END AS starts_at
  FROM (SELECT *, date_trunc('day', created_at) + to_seconds(shift_start) AS same_day FROM slots)
)
SELECT p.feed_id, p.parcel_id, min(s.starts_at) AS starts_at, arg_min(s.slot_id, (s.starts_at, s.slot_id)) AS slot_id
FROM parcels p
LEFT JOIN shifts s ON s.feed_id = p.feed_id AND s.zone = p.zone AND s.starts_at >= p.created_at
GROUP BY p.feed_id, p.parcel_id
