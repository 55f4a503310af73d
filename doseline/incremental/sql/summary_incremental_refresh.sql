-- uses: summary_site_date_over_raw_with_archive
FROM summary_site_date_over_raw_with_archive
