-- Registry rows with a treatment-facility taxonomy code in any of the 15 slots.
SELECT *
FROM registry_rows
WHERE taxonomy_code_1 IN ('324500000X', '3245S0500X') OR taxonomy_code_2 IN ('324500000X', '3245S0500X') OR taxonomy_code_3 IN ('324500000X', '3245S0500X') OR taxonomy_code_4 IN ('324500000X', '3245S0500X') OR taxonomy_code_5 IN ('324500000X', '3245S0500X') OR taxonomy_code_6 IN ('324500000X', '3245S0500X') OR taxonomy_code_7 IN ('324500000X', '3245S0500X') OR taxonomy_code_8 IN ('324500000X', '3245S0500X') OR taxonomy_code_9 IN ('324500000X', '3245S0500X') OR taxonomy_code_10 IN ('324500000X', '3245S0500X') OR taxonomy_code_11 IN ('324500000X', '3245S0500X') OR taxonomy_code_12 IN ('324500000X', '3245S0500X') OR taxonomy_code_13 IN ('324500000X', '3245S0500X') OR taxonomy_code_14 IN ('324500000X', '3245S0500X') OR taxonomy_code_15 IN ('324500000X', '3245S0500X')
