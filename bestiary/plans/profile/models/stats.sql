-- The sum of the six stats for each creature.
SELECT ${carried}, ${base_stats} AS base_stats FROM ${creatures} AS creature
