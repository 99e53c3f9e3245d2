-- Egg steps in hundreds, rounded up, for each creature.
SELECT ${carried}, ${egg_hatch_time} AS egg_hatch_time FROM ${creatures} AS creature
