SELECT id, neighborhood, source, distance FROM filled
