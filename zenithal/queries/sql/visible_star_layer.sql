SELECT request_id, hip, magnitude, x, y, degrees(asin(divisor / v - 1)) AS altitude_degrees,
       (degrees(atan2(-x, y)) + 360) % 360 AS bearing_degrees
FROM placed_stars
WHERE request_id IS NOT NULL AND magnitude <= 5 AND divisor >= v
