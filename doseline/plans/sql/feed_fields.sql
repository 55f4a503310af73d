SELECT field_name, field_no::INTEGER AS field_no
FROM unnest([
    'nhs_number', 'person_forename', 'person_surname', 'person_dob', 'person_gender_code', 'person_postcode',
    'date_and_time', 'site_code', 'site_code_type_uri', 'unique_id', 'unique_id_uri', 'action_flag',
    'performing_professional_forename', 'performing_professional_surname', 'recorded_date', 'primary_source',
    'vaccination_procedure_code', 'vaccination_procedure_term', 'dose_sequence', 'vaccine_product_code',
    'vaccine_product_term', 'vaccine_manufacturer', 'batch_number', 'expiry_date', 'site_of_vaccination_code',
    'site_of_vaccination_term', 'route_of_vaccination_code', 'route_of_vaccination_term', 'dose_amount',
    'dose_unit_code', 'dose_unit_term', 'indication_code', 'location_code', 'location_code_type_uri'
]) WITH ORDINALITY AS fields (field_name, field_no)
