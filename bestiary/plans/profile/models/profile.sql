-- Creatures of one generation with BMI, shared BMI rank, hatch time and stat total.
SELECT * EXCEPT (exact_bmi) FROM ${creatures}
