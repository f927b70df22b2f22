SELECT * EXCLUDE population FROM typical_lengths WHERE population = 'export'
