-- The landed snapshots with their coordinates as columns.
SELECT snapshot_id, make_timestamp(epoch_us(received_at)) AS received_at, city, country, location,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude,
       coalesce(abs(coordinates.latitude) <= 90 AND abs(coordinates.longitude) <= 180, false)
           AS on_globe,
       measurements
FROM station_snapshots
