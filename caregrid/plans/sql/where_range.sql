-- Campuses and programs by inclusive ranges; NULL never matches.
SELECT 'campus_beds_detox_10_30' AS case_name, id FROM directory_campuses WHERE beds_detox BETWEEN 10 AND 30
UNION ALL SELECT 'campus_beds_total_min_100', id FROM directory_campuses WHERE beds_total >= 100
UNION ALL SELECT 'program_ratio_max_0_25', id FROM directory_programs WHERE staff_to_patient_ratio <= 0.25
