/* 45 digits of the quotient by long division, enough to tell any two different BMIs apart. */
CASE WHEN height_meters != 0 AND weight_kilograms IS NOT NULL THEN [
    (weight_kilograms * 10)::HUGEINT * '1e27'::HUGEINT // ${_square_centimetres},
    (weight_kilograms * 10)::HUGEINT * '1e27'::HUGEINT % ${_square_centimetres}
        * '1e18'::HUGEINT // ${_square_centimetres}
] END
