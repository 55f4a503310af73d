-- uses: latest_patient
WITH patients AS (
    SELECT nhs_number, person_dob, regexp_replace(upper(person_postcode), '[ \t]', '', 'g') AS postcode,
        regexp_extract_all(lower(trim(person_forename, ' ') || ' ' || trim(person_surname, ' ')), '(?s).') AS letters
    FROM latest_patient
)
-- levenshtein counts bytes, so each code point of a pair is first given a one-byte stand-in.
SELECT nhs_number_a, nhs_number_b, levenshtein(
    concat_ws('', [chr(list_position(alphabet, letter)) FOR letter IN letters_a]),
    concat_ws('', [chr(list_position(alphabet, letter)) FOR letter IN letters_b])
)::INTEGER AS name_distance
FROM (
    SELECT a.nhs_number AS nhs_number_a, b.nhs_number AS nhs_number_b, a.letters AS letters_a, b.letters AS letters_b,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM patients AS a
    JOIN patients AS b USING (person_dob, postcode)
    WHERE a.nhs_number < b.nhs_number
)
WHERE name_distance <= 2
