SELECT table_name, id, vertex_order, segment, hip,
       try_cast(id AS INT) AS short_id, try_cast(hip AS INT) AS short_hip,
       greatest(id, hip) > 2147483647 OR least(id, hip) < -2147483648 AS overflows
FROM assign_dense_ids
