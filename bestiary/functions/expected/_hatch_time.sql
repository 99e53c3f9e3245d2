ceil(egg_steps::DECIMAL(19, 0) * 0.01)::BIGINT
