-- Kilograms over metres squared for each creature; null for a zero height.
-- exact_bmi isn't published, and may be left out. It orders the BMIs that are too close for a double to tell apart.
SELECT ${carried}, ${bmi_value} AS bmi, ${exact_bmi} AS exact_bmi FROM ${creatures} AS creature
