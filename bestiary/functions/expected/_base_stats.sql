try_cast(hp::HUGEINT + attack + defense + sp_attack + sp_defense + speed AS BIGINT)
