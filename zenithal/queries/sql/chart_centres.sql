SELECT request_id, centre_ra, centre_dec FROM chart_frames WHERE request_id IS NOT NULL
