-- Each creature's rank by BMI, highest first. Ties share a rank, and creatures without a BMI rank first.
-- A plain ranking window would sort every row in one task. Instead, distinct BMIs are ranked inside narrow
-- logarithmic bands and shifted by the rows in higher bands. The column types keep a BMI below 10^13, so the one
-- window without a partition sums up at most 62,000 bands. The ranks of a fixed number of the commonest BMIs are
-- broadcast. Only the rows of the other BMIs are shuffled, and none of those is common enough to overload a task.
WITH creature AS (SELECT * FROM ${creatures}),
tally AS (
    SELECT bmi, exact_bmi, count(*) AS creatures, floor(1024 * signum(bmi) * log1p(abs(bmi))) AS band
    FROM creature
    GROUP BY bmi, exact_bmi
),
bands AS (
    SELECT band, sum(sum(creatures)) OVER (ORDER BY band DESC NULLS FIRST) - sum(creatures) AS in_higher_bands
    FROM tally
    GROUP BY band
),
ranks AS (
    SELECT /*+ BROADCAST(bands) */
        bmi,
        exact_bmi,
        creatures,
        1 + in_higher_bands
            + sum(creatures) OVER (PARTITION BY tally.band ORDER BY bmi DESC, exact_bmi DESC ROWS UNBOUNDED PRECEDING)
            - creatures AS bmi_rank
    FROM tally
    JOIN bands ON tally.band <=> bands.band
),
-- These two must pick the same BMIs, so their order leaves no ties.
common AS (SELECT * FROM tally ORDER BY creatures DESC, bmi, exact_bmi LIMIT ${common_bmis}),
common_ranks AS (SELECT * FROM ranks ORDER BY creatures DESC, bmi, exact_bmi LIMIT ${common_bmis})
SELECT /*+ BROADCAST(common_ranks) */ ${carried}, common_ranks.bmi_rank
FROM creature
JOIN common_ranks ON creature.bmi <=> common_ranks.bmi AND creature.exact_bmi <=> common_ranks.exact_bmi
UNION ALL
SELECT /*+ BROADCAST(common), MERGE(ranks) */ ${carried}, ranks.bmi_rank
FROM creature
LEFT JOIN common ON creature.bmi <=> common.bmi AND creature.exact_bmi <=> common.exact_bmi
JOIN ranks ON creature.bmi <=> ranks.bmi AND creature.exact_bmi <=> ranks.exact_bmi
WHERE common.creatures IS NULL
