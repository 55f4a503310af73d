-- uses: vaccination_summary_over_landed_load
FROM vaccination_summary_over_landed_load
