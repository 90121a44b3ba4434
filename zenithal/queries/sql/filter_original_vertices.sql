SELECT * FROM boundary_points WHERE point_type = 'O'
