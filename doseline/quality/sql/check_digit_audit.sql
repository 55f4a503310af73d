-- uses: number_outcomes
SELECT outcome, count(*) AS row_count, count(DISTINCT nhs_number) AS distinct_numbers FROM number_outcomes GROUP BY ALL
