SELECT request_id, cx AS centre_x, cy AS centre_y, cz AS centre_z
FROM chart_frames
WHERE request_id IS NOT NULL
