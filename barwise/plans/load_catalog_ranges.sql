-- One row per dataset and listed range, in list order.
SELECT d.dataset_id, (u.range_pos - 1)::INTEGER AS range_pos, d.scanned_at, d.exchange, d.asset, d.currency,
       to_timestamp(u.r."from") AS range_from, to_timestamp(u.r."to") AS range_to
FROM datasets d, unnest(d.ranges) WITH ORDINALITY AS u(r, range_pos)
