((weight_kilograms * 10000)::HUGEINT / ${_square_centimetres})
