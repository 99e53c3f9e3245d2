nullif((height_meters * 100)::HUGEINT * (height_meters * 100)::HUGEINT, 0)
