-- uses: feed_lines
SELECT folder, file_name AS _source_file, received_at AS _loaded_at, line_no AS _load_seq,
    coalesce(cells[list_position(names, 'NHS_NUMBER')], '') AS nhs_number,
    coalesce(cells[list_position(names, 'PERSON_FORENAME')], '') AS person_forename,
    coalesce(cells[list_position(names, 'PERSON_SURNAME')], '') AS person_surname,
    coalesce(cells[list_position(names, 'PERSON_DOB')], '') AS person_dob,
    coalesce(cells[list_position(names, 'PERSON_GENDER_CODE')], '') AS person_gender_code,
    coalesce(cells[list_position(names, 'PERSON_POSTCODE')], '') AS person_postcode,
    coalesce(cells[list_position(names, 'DATE_AND_TIME')], '') AS date_and_time,
    coalesce(cells[list_position(names, 'SITE_CODE')], '') AS site_code,
    coalesce(cells[list_position(names, 'SITE_CODE_TYPE_URI')], '') AS site_code_type_uri,
    coalesce(cells[list_position(names, 'UNIQUE_ID')], '') AS unique_id,
    coalesce(cells[list_position(names, 'UNIQUE_ID_URI')], '') AS unique_id_uri,
    coalesce(cells[list_position(names, 'ACTION_FLAG')], '') AS action_flag,
    coalesce(cells[list_position(names, 'PERFORMING_PROFESSIONAL_FORENAME')], '') AS performing_professional_forename,
    coalesce(cells[list_position(names, 'PERFORMING_PROFESSIONAL_SURNAME')], '') AS performing_professional_surname,
    coalesce(cells[list_position(names, 'RECORDED_DATE')], '') AS recorded_date,
    coalesce(cells[list_position(names, 'PRIMARY_SOURCE')], '') AS primary_source,
    coalesce(cells[list_position(names, 'VACCINATION_PROCEDURE_CODE')], '') AS vaccination_procedure_code,
    coalesce(cells[list_position(names, 'VACCINATION_PROCEDURE_TERM')], '') AS vaccination_procedure_term,
    coalesce(cells[list_position(names, 'DOSE_SEQUENCE')], '') AS dose_sequence,
    coalesce(cells[list_position(names, 'VACCINE_PRODUCT_CODE')], '') AS vaccine_product_code,
    coalesce(cells[list_position(names, 'VACCINE_PRODUCT_TERM')], '') AS vaccine_product_term,
    coalesce(cells[list_position(names, 'VACCINE_MANUFACTURER')], '') AS vaccine_manufacturer,
    coalesce(cells[list_position(names, 'BATCH_NUMBER')], '') AS batch_number,
    coalesce(cells[list_position(names, 'EXPIRY_DATE')], '') AS expiry_date,
    coalesce(cells[list_position(names, 'SITE_OF_VACCINATION_CODE')], '') AS site_of_vaccination_code,
    coalesce(cells[list_position(names, 'SITE_OF_VACCINATION_TERM')], '') AS site_of_vaccination_term,
    coalesce(cells[list_position(names, 'ROUTE_OF_VACCINATION_CODE')], '') AS route_of_vaccination_code,
    coalesce(cells[list_position(names, 'ROUTE_OF_VACCINATION_TERM')], '') AS route_of_vaccination_term,
    coalesce(cells[list_position(names, 'DOSE_AMOUNT')], '') AS dose_amount,
    coalesce(cells[list_position(names, 'DOSE_UNIT_CODE')], '') AS dose_unit_code,
    coalesce(cells[list_position(names, 'DOSE_UNIT_TERM')], '') AS dose_unit_term,
    coalesce(cells[list_position(names, 'INDICATION_CODE')], '') AS indication_code,
    coalesce(cells[list_position(names, 'LOCATION_CODE')], '') AS location_code,
    coalesce(cells[list_position(names, 'LOCATION_CODE_TYPE_URI')], '') AS location_code_type_uri
FROM (
    SELECT *, list_reverse(header[:len(field_values)]) AS names, list_reverse(field_values[:len(header)]) AS cells
    FROM feed_lines
    WHERE line_no > header_line_no
)
