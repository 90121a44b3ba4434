SELECT * FROM ordered_layer_export
