SELECT * FROM boundary_points
