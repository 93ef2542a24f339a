FROM wide
