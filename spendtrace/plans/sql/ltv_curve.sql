SELECT acquisition_channel, months_since_first_order,
       sum(cumulative_revenue)::DOUBLE / nullif(sum(cohort_size), 0) AS ltv
FROM cohort_ltv
GROUP BY ALL
HAVING months_since_first_order BETWEEN 0 AND 6
