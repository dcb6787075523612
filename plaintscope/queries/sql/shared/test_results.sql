-- The p-value integrates the density from chi2 upwards, by the trapezoid rule on a logarithmic grid.
SELECT *,
    if(chi2 = 0, 1, greatest(1e-300, 0.1 * list_sum([
        exp((dof / 2 - 1) * ln(chi2 / 2 + exp(u / 10)) - chi2 / 2 - exp(u / 10) + u / 10 - lgamma(greatest(dof, 1) / 2))
        FOR u IN range(-700, 60)
    ]))) AS p_value,
    if(dof > 0, sqrt(chi2 / (n * (least(levels, outcomes) - 1))), NULL) AS cramers_v,
    CASE WHEN cramers_v < 0.2 THEN 'small' WHEN cramers_v < 0.4 THEN 'moderate' WHEN dof > 0 THEN 'large' END
        AS strength
FROM (
    SELECT test, part, sum(observed)::BIGINT AS n,
        count(DISTINCT level) AS levels,
        count(DISTINCT outcome)::INTEGER AS outcomes,
        ((levels - 1) * (outcomes - 1))::INTEGER AS dof,
        if(dof = 1, sum(greatest(abs(observed - expected) - 0.5, 0) ^ 2 / expected),
            sum((observed - expected) ^ 2 / expected)) AS statistic,
        if(dof = 0 OR statistic < 1e-12, 0, statistic) AS chi2
    FROM test_cells
    GROUP BY test, part
)
