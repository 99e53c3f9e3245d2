(weight_kilograms::DOUBLE / (height_meters::VARCHAR::FLOAT * height_meters::VARCHAR::FLOAT)::DOUBLE)
